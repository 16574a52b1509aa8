"""Tests for validating and loading CSV exports. All lines, including the corrupt ones, are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from gapline.ingest.fundamentals import find_invalid_lines, find_key_violations
from gapline.plans.fundamentals import (
    ExportValidationError,
    FileValidationResult,
    load_export_folder,
    load_landed_exports,
    read_landed_file,
)
from gapline.schemas import CSV_LINES, DCF, FUNDAMENTALS, RATINGS, SCORES
from gapline.session import setting
from gapline.sources.csv_records import read_records
from gapline.sources.store import Transaction
from tests.support import collect_column, day, moment, collect_rows


def export(symbol="A", **overrides):
    """Return a valid export's data lines by table name. An override replaces a file, or omits it if ``None``."""
    files = {
        "dcf": [f"{symbol},2024-01-01,1.5,NaN", f"{symbol},2024-01-02,,"],
        "ratings": [f'"{symbol}",2024-01-01,"NR, ""watch""",1,2,3,4,5,""'],
        "scores": [f"{symbol},USD,-Infinity,7,1.0000005,-1.0000005,2.5E+03,,,,"],
        "key_metrics_ttm": [symbol + ",1" * 42],
        "ratios_ttm": [],
    }
    return {
        name: lines for name, lines in (files | overrides).items() if lines is not None
    }


@pytest.fixture
def export_folder(tmp_path_factory):
    """Return a helper that writes an export as CSV files with a byte order mark and CRLF line endings."""

    def write_export(files):
        root = tmp_path_factory.mktemp("export")
        for name, lines in files.items():
            (root / f"{name}.csv").write_text(
                "\r\n".join(["Any,Header", *lines, ""]), encoding="utf-8-sig"
            )
        return str(root)

    return write_export


@pytest.fixture
def landed_lines(folder):
    """Return a helper that builds the ``csv_lines`` landing table from the given exports, one per day."""

    def make_lines_df(*exports):
        export_files = [
            (day(offset), name, lines)
            for offset, files in enumerate(exports)
            for name, lines in files.items()
        ]
        records = [
            {
                "file_id": file_id,
                "export_date": date,
                "file_name": f"{name}.csv",
                "line_no": line_no,
                "line": line,
            }
            for file_id, (date, name, lines) in enumerate(export_files)
            for line_no, line in enumerate(["Any,Header", *lines], start=1)
        ]
        return folder(csv_lines=records).read(CSV_LINES)

    return make_lines_df


def test_loading_export_folder_creates_all_five_tables(export_folder, store):
    checks = load_export_folder(store, export_folder(export()))
    assert [check.n_lines for check in checks] == [2, 1, 1, 1, 0]
    assert [store.read(table).count() for table in FUNDAMENTALS] == [2, 1, 1, 1, 0]
    assert collect_rows(
        store.read(RATINGS), "symbol", "rating", "price_to_book_score"
    ) == [("A", 'NR, "watch"', None)]
    assert (
        store.read(DCF).first().loaded_at
        == store.read(SCORES).first().loaded_at
        > moment()
    )


@pytest.mark.parametrize(
    ("change", "finding"),
    [
        ({"scores": None}, FileValidationResult("scores", file_present=False)),
        (
            {"dcf": ["B,2024-01-01,x,1", "B,2024-01-02,1", "B,2024-01-03,1,1,1"]},
            FileValidationResult("dcf", True, 3, n_bad=3),
        ),
        (
            {"dcf": ["B,2024-01-01,1,1", '"B",2024-01-01,2,2']},
            FileValidationResult("dcf", True, 2, n_repeated=1),
        ),
    ],
)
def test_invalid_export_folder_leaves_store_unchanged(
    export_folder, store, change, finding
):
    with pytest.raises(ExportValidationError) as exc_info:
        load_export_folder(store, export_folder(export("B", **change)))
    assert [check for check in exc_info.value.checks if not check.passed] == [finding]
    assert store.version() == 0


def test_loads_multiline_quoted_fields(export_folder, store):
    grades = ['"two ""whole""\n\nlines\r\n"', '5" nail', '"B"']
    ratings = [f"A,{day(offset)},{grade},,,,,," for offset, grade in enumerate(grades)]
    load_export_folder(store, export_folder(export(ratings=ratings)))
    assert collect_column(store.read(RATINGS), "rating") == [
        'two "whole"\n\nlines\r\n',
        '5" nail',
        "B",
    ]


@pytest.mark.parametrize("grade", ["A", '"two\nlines"'])
def test_files_and_landed_lines_have_same_validation_results(
    export_folder, landed_lines, store, grade
):
    files = export(
        dcf=["A,2024-01-01,1,1", "", "A,2024-01-02,1,1", "A,2024-01-02,2,2", ""],
        ratings=[f"A,2024-01-01,{grade},,,,,,", "", "  ", ",2024-01-01,,,,,,,"],
        scores=['#A,U"SD,,,,,,,,,', "B,USD,x,,,,,,,,"],
    )
    with pytest.raises(ExportValidationError) as exc_info:
        load_export_folder(store, export_folder(files))
    assert sorted(exc_info.value.checks) == collect_rows(
        load_landed_exports(store, landed_lines(files)), *FileValidationResult._fields
    )
    assert [check.n_bad for check in exc_info.value.checks] == [2, 3, 1, 0, 0]


def test_only_first_record_of_each_file_is_treated_as_header(spark, tmp_path):
    lines = [f"line {i}" for i in range(200)]
    (tmp_path / "1.csv").write_text("\n".join(["header", *lines[:150], ""]))
    (tmp_path / "2.csv").write_text("\n".join(["", *lines[150:]]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        assert collect_rows(read_records(spark, str(tmp_path)), "line") == sorted(
            (line,) for line in lines
        )


def test_partial_write_failure_rolls_back_and_rerun_succeeds(
    landed_lines, store, monkeypatch
):
    load_landed_exports(store, landed_lines(export("A")))
    original_write = Transaction._write

    def fail_on_scores_write(transaction, table, df):
        if table == SCORES:
            raise OSError("disk full")
        return original_write(transaction, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "_write", fail_on_scores_write)
        load_landed_exports(store, landed_lines(export("B")))
    assert store.read(DCF).first().symbol == store.read(SCORES).first().symbol == "A"
    load_landed_exports(store, landed_lines(export("B")))
    assert store.read(DCF).first().symbol == store.read(SCORES).first().symbol == "B"


def test_store_retains_latest_accepted_export(landed_lines, store):
    lines_df = landed_lines(
        {"notes": ["x"]}, export("A"), export("B", dcf=[]), export("C", ratings=[""])
    )
    report_df = load_landed_exports(store, lines_df)
    outcomes = collect_rows(
        report_df.filter("table_name = 'dcf'"), "export_date", "accepted", "rows_after"
    )
    assert outcomes == [
        (day(0), False, 0),
        (day(1), True, 2),
        (day(2), True, 0),
        (day(3), False, 0),
    ]
    assert collect_rows(store.read(SCORES), "symbol") == [("B",)]
    assert store.version() == 2


def test_load_report_counts_rows_actually_written(landed_lines, store, monkeypatch):
    original_write = Transaction._write
    is_first_row = "monotonically_increasing_id() = 0"
    monkeypatch.setattr(
        Transaction,
        "_write",
        lambda transaction, table, df: original_write(
            transaction, table, df.filter(is_first_row)
        ),
    )
    report_df = load_landed_exports(store, landed_lines(export()))
    assert collect_rows(
        report_df.filter("table_name = 'dcf'"), "n_lines", "rows_after"
    ) == [(2, 1)]


def test_monetary_values_round_half_away_from_zero_and_rejected_lines_are_counted(
    landed_lines,
):
    scores_df, n_rejected = read_landed_file(
        landed_lines(export(), {"scores": ["A,USD,1,3.5,,,,,,,"]}), SCORES
    )
    expected_amounts = (Decimal("1.000001"), Decimal("-1.000001"), Decimal(2500))
    assert collect_rows(
        scores_df, "working_capital", "total_assets", "retained_earnings"
    ) == [expected_amounts]
    assert n_rejected == 1


def test_invalid_lines_report_first_reason_and_leftmost_column(landed_lines):
    expected_errors = {
        "": ("field_count", None),
        "   ": ("field_count", None),
        "A,2024-01-01,1,2,": ("field_count", None),
        '"A,2024-01-01,1,2': ("field_count", None),
        ",soon,x,1": ("bad_value", "date"),
        'A,,1,"1,250"': ("bad_value", "stock_price"),
        '"",,1,2': ("empty_key", "symbol"),
        "A,,1,2": ("empty_key", "date"),
    }
    invalid_rows = find_invalid_lines(
        landed_lines({"dcf": [*expected_errors, "#A\\,2024-01-01,1,2"], "notes": ["x"]})
    ).collect()
    assert {
        row.line: (row.reason, row.column_name) for row in invalid_rows
    } == expected_errors


def test_keys_are_compared_as_text_within_one_export(landed_lines):
    first_export = {
        "dcf": ["A,soon", '"A",soon,1,2,3', "a,soon", "A", ""],
        "scores": ["A,1"],
    }
    lines_df = landed_lines(first_export, {"scores": ["A,2"]})
    violations = collect_rows(
        find_key_violations(lines_df), "symbol", "date_text", "violation", "n_lines"
    )
    assert violations == [("A", "", "empty_key", 1), ("A", "soon", "repeated_key", 2)]
