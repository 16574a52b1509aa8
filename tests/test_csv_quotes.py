"""Tests for CSV quote state detection against a per-character state machine, and for stored block sizes."""

from __future__ import annotations

from functools import reduce
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from gapline.sources import csv_records
from gapline.sources.csv_records import ends_inside_quotes, read_records


def step(state, character):
    if state == "quoted":
        return "after_quote" if character == '"' else "quoted"
    if character == ",":
        return "field_start"
    return "quoted" if character == '"' and state != "plain" else "plain"


def test_quote_state_matches_reference_for_all_short_lines():
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('",é\r', repeat=length)
    ]
    for initial_state, actual in zip(
        ("field_start", "quoted"), ends_inside_quotes(pa.array(lines))
    ):
        assert actual.tolist() == [
            reduce(step, line, initial_state) == "quoted" for line in lines
        ]


def test_quote_state_handles_long_lines_and_invalid_utf8():
    # The invalid bytes are synthetic test data.
    lines = pa.array(
        [b'1,"' + b'""x"",' * 2_000_000, b'\xff,"\xc3', b'"\xff\x00"']
    ).view(pa.string())
    assert ends_inside_quotes(lines)[0].tolist() == [True, True, False]


def test_row_group_size_is_bounded_for_highly_compressible_blocks(
    spark, tmp_path, monkeypatch
):
    csv_path = tmp_path / "large.csv"
    blocks_dir = tmp_path / "blocks"
    csv_path.write_text("text\n" + f'"{"x" * 5000}\n{"y" * 5000}"\n' * 4000)
    monkeypatch.setattr(csv_records, "scratch_folder", lambda _: str(blocks_dir))
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert read_records(spark, str(csv_path)).count() == 4000
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    (metadata,) = map(pq.read_metadata, blocks_dir.glob("*.parquet"))
    row_group_sizes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert (
        max(row_group_sizes) < 10 * 2**20
        and sum(row_group_sizes) > csv_path.stat().st_size
    )
