"""Tests for the splittable CSV reader against Python's ``csv`` module. All files, even corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gapline.plans.csv_files import CsvValidationError, load_csv_files
from gapline.session import setting
from gapline.sources.csv_records import read_records
from tests.support import collect_rows, count_shuffled_rows

COLUMNS = {"id": "bigint", "note": "string", "a.b": "string"}
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    '",',
    ',"',
    '"\n"',
    "\\",
    " ",
    "\t",
    "é😀",
    "#",
    "\0",
    "plain text",
]


def override_split_size(spark, n_bytes):
    return setting(spark, "spark.sql.files.maxPartitionBytes", str(n_bytes))


def write_file(path, rows):
    """Write ``rows`` as CSV with a two-line header. Return each with its record number, start line and line count."""
    text = '"id\nof the row",note,more\r\n'
    expected_rows = []
    for record_no, row in enumerate(rows, start=1):
        csv.writer(record_buffer := io.StringIO()).writerow(row)
        values = (None if value == "" else value for value in row)
        expected_rows.append(
            (
                *values,
                record_no,
                text.count("\n") + 1,
                record_buffer.getvalue().count("\n"),
            )
        )
        text += record_buffer.getvalue()
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode("utf-8-sig"))
    return expected_rows


@pytest.mark.parametrize("split_bytes", [211, 2**20])
def test_records_and_line_numbers_are_independent_of_split_size(
    spark, store, tmp_path, split_bytes
):
    rng, expected = random.Random(split_bytes), []
    for start_id in (0, 100):
        notes = (
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(12))) for _ in range(200)
        )
        expected += write_file(
            tmp_path / "in" / f"{start_id}.csv",
            zip(range(start_id, start_id + 100), notes, notes),
        )
    with override_split_size(spark, split_bytes):
        loaded_df = load_csv_files(store, str(tmp_path / "in"), "notes", COLUMNS)
    assert sorted(map(tuple, loaded_df.drop("file").collect())) == expected


def test_field_with_embedded_csv_can_span_multiple_splits_and_blocks(
    spark, store, tmp_path
):
    rows = [
        (1, "a", "b"),
        (2, "7,looks,like a record\n" * 200_000, '"' * 500_000),
        (3, "c", "d"),
    ]
    expected = write_file(tmp_path / "long.csv", rows)
    with override_split_size(spark, 1_500_000):
        loaded_df = load_csv_files(store, str(tmp_path / "long.csv"), "notes", COLUMNS)
    assert sorted(map(tuple, loaded_df.drop("file").collect())) == expected


def test_record_boundaries_with_stray_quotes_match_python_csv(spark, tmp_path):
    text = (
        "header\n"
        + "".join(random.Random(1).choices(['"', ",", "\n", "a", "b"], k=3000))
        + '\nx",\n'
    )
    (tmp_path / "stray.csv").write_text(text)
    reader = csv.reader(io.StringIO(text))
    end_line_numbers = [reader.line_num for _ in reader]
    with override_split_size(spark, 150):
        records_df = read_records(spark, str(tmp_path)).selectExpr(
            "record_no", "first_line + n_lines - 1 AS last"
        )
    assert collect_rows(records_df) == list(enumerate(end_line_numbers))[1:]


def test_shuffles_only_fragments_of_records_spanning_splits(spark, tmp_path):
    rows = [
        (row_id, "over\n" * 300 if row_id == 100 else 'say "x"', "")
        for row_id in range(400)
    ]
    write_file(tmp_path / "notes.csv", rows)
    with override_split_size(spark, 1000):
        records_df = read_records(spark, str(tmp_path))
    assert len(records_df.collect()) == 400
    assert 2 <= count_shuffled_rows(records_df) <= 3


@pytest.mark.parametrize(
    ("text", "n_bad", "fault"),
    [
        (
            'h\n1,a,b\n2,a,"open\n' + "3,a,b\n" * 500,
            1,
            (2, 3, 501, "unclosed_quote", None),
        ),
        ('"h\n1,a,b\n', 1, (0, 1, 2, "unclosed_quote", None)),
        ('h\n1,"a\nb",c\n2,a\n\n3,a,b,c\n', 3, (2, 4, 1, "field_count", None)),
        ("h\n1,a,b\n2.5,a,b", 1, (2, 3, 1, "bad_value", "id")),
    ],
    ids=["unclosed", "unclosed-header", "field-count", "bad-value"],
)
def test_malformed_file_is_rejected_without_partial_output(
    spark, store, tmp_path, text, n_bad, fault
):
    (tmp_path / "bad.csv").write_text(text)
    with override_split_size(spark, 500), pytest.raises(
        CsvValidationError, match="bad.csv"
    ) as exc_info:
        load_csv_files(store, str(tmp_path / "bad.csv"), "notes", COLUMNS)
    assert (exc_info.value.n_bad, exc_info.value.first_fault[1:]) == (n_bad, fault)
    assert store.version() == 0 and not list(Path(tmp_path, "store").rglob("*.parquet"))


def test_parses_timestamps_booleans_and_empty_field_and_rejects_reserved_column(
    store, tmp_path
):
    (tmp_path / "times.csv").write_text("at,flag\n2024-03-10 02:30:00.25,TRUE\n,f\n")
    loaded_df = load_csv_files(
        store,
        str(tmp_path / "times.csv"),
        "times",
        {"at": "timestamp_ntz", "flag": "boolean"},
    )
    assert collect_rows(loaded_df, "at", "flag") == [
        (None, False),
        (dt.datetime(2024, 3, 10, 2, 30, 0, 250_000), True),
    ]
    (tmp_path / "one.csv").write_text("n\n\n5\n")
    assert collect_rows(
        load_csv_files(store, str(tmp_path / "one.csv"), "one", {"n": "int"}), "n"
    ) == [(None,), (5,)]
    with pytest.raises(ValueError, match="reason"):
        load_csv_files(store, str(tmp_path / "one.csv"), "one", {"Reason": "int"})


def test_write_plan_contains_no_sort(store, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    write_file(
        tmp_path / "in" / "notes.csv", [(row_id, "a\nb", "c") for row_id in range(5)]
    )
    assert load_csv_files(store, str(tmp_path / "in"), "notes", COLUMNS).count() == 5
    assert "CollectMetrics" in plans[-1] and "Sort [" not in plans[-1]
