"""Split CSV files of any size into records in parallel, with support for multiline quoted fields.

A task reading a split from the middle of a file cannot know whether it starts inside quotes. It therefore
scans its lines from both initial quote states, recording the record boundaries and final state for each.
A prefix scan over each file's splits, using one summary row per split, then selects the correct result.

Files are read once. Only the few records that span blocks of lines are shuffled for reassembly;
all other records stay in their partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gapline.operators.joins import broadcast_if_small
from gapline.session import scratch_folder

# Record lineage: source file, record number after the header and first line (both 1-based), and line count.
RECORD_LINEAGE_COLUMNS = {
    "file": "string",
    "record_no": "bigint",
    "first_line": "bigint",
    "n_lines": "bigint",
}

# A quote opens a quoted section only at the start of a field. Inside one, quotes are escaped by doubling.
_QUOTED = r'(?:[^"]|"")*'
_UP_TO_COMMA = r'(?:[^",][^,]*)?,'
_UP_TO_OPENING_QUOTE = rf'(?:(?:"{_QUOTED}")?{_UP_TO_COMMA})*"'

# For each initial quote state of a line or split, the pattern matching lines that end inside quotes.
_OPEN_QUOTE_PATTERNS = {
    "from_outside": rf"\A{_UP_TO_OPENING_QUOTE}{_QUOTED}\z",
    "from_inside": rf'\A(?:{_QUOTED}"{_UP_TO_COMMA}{_UP_TO_OPENING_QUOTE})?{_QUOTED}\z',
}

_BLOCK_BYTES = 2**20

# Writers and readers buffer one row group at a time. Its size bounds their memory only when uncompressed.
_SMALL_ROW_GROUPS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * _BLOCK_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# The result of scanning a block from one initial state. ``edges`` holds the record boundaries as line offsets.
# The first and last records may be fragments.
_QUOTE_SCAN_TYPE = pa.struct(
    {
        "starts_inside": pa.bool_(),
        "ends_inside": pa.bool_(),
        "ends_before": pa.int64(),
        "edges": pa.list_(pa.int32()),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "lines_before": pa.int64(),
        "lines": pa.list_(pa.string()),
    }
    | dict.fromkeys(_OPEN_QUOTE_PATTERNS, _QUOTE_SCAN_TYPE)
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory as one row per record, with ``RECORD_LINEAGE_COLUMNS`` and the text in ``line``.

    The first record of each file is its header and is skipped. Records end in LF or CRLF, and blank lines count
    as records. An unclosed quote turns the rest of its file into a single record with a NULL ``line``. Task
    memory scales with the longest record, not with file size.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
    )
    blocks = _materialize_blocks(
        lines.mapInArrow(_scan_quote_states, from_arrow_schema(_BLOCK_SCHEMA))
    )
    with_offsets = blocks.join(
        broadcast_if_small(_compute_split_offsets(blocks)), ["file", "split"]
    )
    resolved = with_offsets.withColumn("reading", _select_quote_scan()).select(
        "*", "reading.*"
    )

    last_index = F.size("edges") - 2

    def is_fragment(index: Column) -> Column:
        return ((index == 0) & F.col("starts_inside")) | (
            (index == last_index) & F.col("ends_inside")
        )

    complete = _extract_records(
        resolved,
        F.filter(F.sequence(F.lit(0), last_index), lambda index: ~is_fragment(index)),
    )
    fragments = _extract_records(
        resolved, F.filter(F.array_distinct(F.array(F.lit(0), last_index)), is_fragment)
    )
    texts = F.sort_array(
        F.collect_list(
            F.when(F.col("line").isNotNull(), F.struct("first_line", "line"))
        )
    )["line"]
    reassembled = fragments.groupBy("file", "record_no").agg(
        F.min("first_line").alias("first_line"),
        F.sum("n_lines").alias("n_lines"),
        F.when(F.count("line") > 0, F.array_join(texts, "\n")).alias("line"),
    )
    records = complete.unionByName(reassembled).where(
        (F.col("record_no") > 0) | F.col("line").isNull()
    )
    line = F.col("line")
    # Slice as binary to avoid counting the string's characters.
    without_cr = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    return records.withColumn(
        "line", F.when(line.endswith("\r"), without_cr).otherwise(line)
    )


def ends_inside_quotes(lines: pa.Array) -> list[np.ndarray]:
    """Return two masks of the lines that end inside quotes: one assuming they start outside, then one inside.

    Arrow's automaton-based regex engine takes one step per byte. The JVM's is far slower on quote-heavy text.
    """
    raw = lines.cast(pa.large_binary())
    return [
        pc.match_substring_regex(raw, pattern).to_numpy(zero_copy_only=False)
        for pattern in _OPEN_QUOTE_PATTERNS.values()
    ]


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize ``blocks`` as Parquet in shared storage. A checkpoint's serializer would retain 100 per task."""
    folder = scratch_folder(blocks.sparkSession)
    blocks.write.options(**_SMALL_ROW_GROUPS).parquet(folder)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(folder)


def _scan_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan from both initial quote states, yielding one row per block. Counts are relative to the block's split."""
    blocks = (block for batch in filter(len, batches) for block in _blocks(batch))
    for (file, split), group in groupby(
        blocks, lambda block: (block["file"][0].as_py(), block["split"][0].as_py())
    ):
        n_lines = 0
        n_ends = dict.fromkeys(_OPEN_QUOTE_PATTERNS, 0)
        in_quotes = dict(zip(_OPEN_QUOTE_PATTERNS, (False, True)))
        for block in group:
            transitions = ends_inside_quotes(block["value"])
            scans = []
            for start_state in _OPEN_QUOTE_PATTERNS:
                states = _propagate_quote_states(in_quotes[start_state], *transitions)
                boundaries = np.r_[
                    0, np.flatnonzero(~states[:-1]) + 1, len(block)
                ].astype(np.int32)
                scans.append(
                    [
                        (
                            in_quotes[start_state],
                            bool(states[-1]),
                            n_ends[start_state],
                            boundaries,
                        )
                    ]
                )
                in_quotes[start_state], n_ends[start_state] = bool(states[-1]), n_ends[
                    start_state
                ] + int((~states).sum())
            lines = pa.ListArray.from_arrays(
                [0, len(block)], block["value"].cast(pa.string())
            )
            yield pa.record_batch(
                [[file], [split], [n_lines], lines, *scans], schema=_BLOCK_SCHEMA
            )
            n_lines += len(block)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slice ``batch`` into blocks at each split boundary and roughly every ``_BLOCK_BYTES``."""
    block_keys = np.array(
        [
            batch["file"].dictionary_encode().indices.to_numpy(),
            batch["split"].to_numpy(),
            pc.binary_length(batch["value"]).to_numpy().cumsum() // _BLOCK_BYTES,
        ]
    )
    boundaries = np.flatnonzero(np.diff(block_keys).any(axis=0)) + 1
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([0, *boundaries, len(batch)])
    )


def _propagate_quote_states(
    starts_inside: bool, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return whether each consecutive line ends inside quotes, given its end state for either start state.

    Each line preserves the state, toggles it or resets it to a fixed value. The current state is therefore the
    value at the last reset, inverted once for each toggle since.
    """
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        (from_outside == from_inside) * np.arange(1, len(parity) + 1)
    )
    return np.append(starts_inside, from_outside ^ parity)[last_reset] ^ parity


def _compute_split_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, line and record offsets, and its file's count of terminated records.

    Uses the same prefix scan as ``_propagate_quote_states``, over a file's splits instead of a block's lines.
    """

    def summarize_scan(start_state: str) -> Column:
        scan = F.col(start_state)
        n_ends = (
            scan.ends_before + F.size(scan.edges) - 1 - scan.ends_inside.cast("int")
        )
        return F.max_by(
            F.struct(scan.ends_inside.alias("inside"), n_ends.alias("n_ends")),
            "lines_before",
        )

    n_lines = F.sum(F.element_at("from_outside.edges", -1)).alias("n_lines")
    splits = blocks.groupBy("file", "split").agg(
        n_lines, *(summarize_scan(state).alias(state) for state in _OPEN_QUOTE_PATTERNS)
    )

    split_window = Window.partitionBy("file").orderBy("split")
    preceding = split_window.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = split_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    from_outside, from_inside = (
        F.col(f"{state}.inside") for state in _OPEN_QUOTE_PATTERNS
    )
    parity = F.col("parity")
    reset_state = F.last(
        F.when(from_outside == from_inside, from_outside != parity), ignorenulls=True
    ).over(preceding)
    return (
        splits.withColumn(
            "parity", F.count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
        )
        .withColumn(
            "split_starts_inside", F.coalesce(reset_state, F.lit(False)) != parity
        )
        .select(
            "file",
            "split",
            "split_starts_inside",
            F.coalesce(F.sum("n_lines").over(preceding), F.lit(0)).alias(
                "lines_before_split"
            ),
            F.coalesce(
                F.sum(_select_quote_scan().n_ends).over(preceding), F.lit(0)
            ).alias("ends_before_split"),
            F.sum(_select_quote_scan().n_ends).over(whole_file).alias("ends_in_file"),
        )
    )


def _select_quote_scan() -> Column:
    return F.when(F.col("split_starts_inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )


def _extract_records(blocks: DataFrame, indices: Column) -> DataFrame:
    """Extract the records at ``indices`` from each block, one per row. Unterminated records get a NULL ``line``."""

    def build_record(index: Column) -> Column:
        start = F.get("edges", index)
        end = F.get("edges", index + 1)
        record_no = F.col("ends_before_split") + F.col("ends_before") + index
        text = F.array_join(F.slice("lines", start + 1, end - start), "\n")
        return F.struct(
            record_no.alias("record_no"),
            (F.col("lines_before_split") + F.col("lines_before") + start + 1).alias(
                "first_line"
            ),
            (end - start).cast("bigint").alias("n_lines"),
            F.when(record_no < F.col("ends_in_file"), text).alias("line"),
        )

    return blocks.select("file", F.inline(F.transform(indices, build_record)))
