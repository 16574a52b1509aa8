"""Remove long duplicate substrings from a corpus, using suffix arrays built by prefix-free parsing.

A single suffix array would be many times the size of the corpus. Only suffixes that share their first
``length`` bytes need to be adjacent, so they are sorted in independent shards, with two levels of parsing:

1. Parse the corpus. Each window of ``length`` bytes has an *anchor*, its minimum rolling hash, and a new
   phrase starts whenever the anchor changes. Phrases overlap so that each window is in exactly one.
2. Count the phrases to build a dictionary of distinct ones. It stores a passage once regardless of its
   frequency, and all windows of a phrase that occurs more than once are duplicates.
3. Shard the dictionary by anchor. Identical windows in different phrases have the same anchor, so each
   shard is highly repetitive. ``suffix_array`` parses the shard again and combines the suffix arrays of
   the resulting dictionary and parse; adjacent suffixes are then compared byte by byte.

Counting shuffles only phrase positions and 128-bit phrase keys. The texts themselves are shuffled twice:
to extract the text of phrases that share an anchor, and to remove the duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gapline.llm.frames import (
    DOC_KEY,
    doc_key,
    limit_arrow_batch_bytes,
    pack_rows,
    make_row_udf,
    saved,
    spread,
    unpack_rows,
    utf8,
)
from gapline.llm.suffix_array import rolling_hashes, sorted_suffixes
from gapline.operators.reshape import union_by_name

# One row per occurrence of a phrase of ``size`` bytes, with its anchor at byte offset ``lead``. Periodic text
# repeats a phrase consecutively; those ``copies`` are collapsed into one row that spans ``reach`` bytes.
_PARSE_COLUMNS = (
    *DOC_KEY,
    "anchor",
    "digest",
    "start",
    "size",
    "lead",
    "copies",
    "reach",
)
_PHRASE_KEY = ["anchor", "digest"]

_MAX_ANCHOR_BYTES = 64
_WINDOWS_PER_CHUNK = 2**15
_COMPARISON_BATCH_BYTES = 2**22
_POSITION_MASK = np.uint64(2**24 - 1)
# Cell widths used to split the phrases of a skewed anchor, tried in order.
_CELL_WIDTHS = (12, 1)


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``removed_spans`` (maximal runs of duplicate bytes) and ``kept_bytes`` (the remaining bytes).

    A byte is removed if it is in a ``length``-byte substring of the UTF-8 text that also occurs at another
    position, in any row. All occurrences are removed, and matches never span rows. NULL text is treated as
    empty. Every row is returned regardless of its id, and duplicate rows count as separate occurrences.
    Empty input returns an empty DataFrame.
    """
    spans = find_repeated_spans(
        docs.select(*doc_key(id_col, text_col), utf8(text_col).alias("text")),
        length,
        shard_bytes,
    )
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    rows = pack_rows(docs, id_col, text_col).join(spans_by_doc, DOC_KEY, "left")
    remove_spans_udf = make_row_udf(
        docs.sparkSession,
        _remove_spans,
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
    result = remove_spans_udf(utf8(F.col("row")[text_col]), "spans.start", "spans.end")
    return unpack_rows(rows, removed_spans=result.spans, kept_bytes=result.kept)


def find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and ``end`` of possibly overlapping byte ranges covering exactly the duplicates.

    An anchor with more than ``shard_bytes`` of distinct phrases, such as a common line in many different
    contexts, is too skewed to fit in a shard. Its phrases are split, given finer anchors and counted again.
    """
    if not 0 < length <= 2**20:
        raise ValueError("The length of a repeat must be between 1 and 2 ** 20 bytes")
    limit_arrow_batch_bytes(texts.sparkSession)
    parse = saved(
        texts.mapInArrow(
            partial(_parse_texts, length),
            ", ".join(f"{name} long" for name in _PARSE_COLUMNS),
        )
    )
    shared_anchors = saved(
        parse.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicate_spans, candidates = _count_phrases(
        saved(parse.join(shared_anchors, "anchor", "left_semi"))
    )
    spans = [duplicate_spans]
    phrases = saved(_attach_phrase_text(candidates, texts))

    for cell_width in _CELL_WIDTHS:
        anchor_sizes = phrases.groupBy("anchor").agg(F.sum("size").alias("load"))
        skewed_anchors = saved(
            anchor_sizes.filter(F.col("load") > shard_bytes).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        spans.append(
            _find_shared_windows(
                phrases.join(skewed_anchors, "anchor", "left_anti"), length, shard_bytes
            )
        )
        cells = _split_into_cells(
            phrases.join(skewed_anchors, "anchor", "left_semi"), cell_width, length
        )
        duplicate_spans, candidates = _count_phrases(saved(cells))
        spans.append(duplicate_spans)
        phrases = saved(candidates)
    return saved(
        union_by_name([*spans, _find_shared_windows(phrases, length, shard_bytes)])
    )


def _parse_texts(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, phrases = [], []
        for *key, text in zip(
            *(batch[name].to_pylist() for name in (*DOC_KEY, "text"))
        ):
            for start in range(0, len(text) - length + 1, _WINDOWS_PER_CHUNK):
                keys.append(key)
                phrases.append(
                    _parse_chunk(
                        text[start : start + _WINDOWS_PER_CHUNK + length - 1],
                        start,
                        length,
                    )
                )
        if phrases:
            key_columns = np.array(keys).T.repeat(
                [chunk.shape[1] for chunk in phrases], axis=1
            )
            yield pa.record_batch(
                [*key_columns, *np.hstack(phrases)], names=_PARSE_COLUMNS
            )


def _parse_chunk(text: bytes, offset: int, length: int) -> np.ndarray:
    """Parse a text chunk that starts at ``offset`` into the columns ``anchor`` through ``reach``."""
    width = min(_MAX_ANCHOR_BYTES, 2 ** max(0, length.bit_length() - 2))
    hashes = rolling_hashes(text, width)
    # Store the position in the low bits so that ties for a window's minimum resolve to the leftmost hash.
    min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, length - width + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    boundaries = _find_run_boundaries(min_hashes[1:] != min_hashes[:-1])
    starts = boundaries[:-1]
    ends = boundaries[1:] + length - 1
    anchor_positions = (min_hashes[starts] & _POSITION_MASK).view(np.int64)
    digests = [
        xxh3_64_intdigest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    anchors = hashes[anchor_positions].view(np.int64)
    digests = np.array(digests, np.uint64).view(np.int64)

    runs = _find_run_boundaries(digests[1:] != digests[:-1])
    first, last = runs[:-1], runs[1:] - 1
    columns = np.array(
        [anchors, digests, starts + offset, ends - starts, anchor_positions - starts]
    )[:, first]
    return np.concatenate([columns, [last - first + 1, ends[last] - starts[first]]])


def _find_run_boundaries(differs_from_next: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], differs_from_next, [True]]).nonzero()[0]


def _count_phrases(parse: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate phrases, and one occurrence of each phrase that shares its anchor with another."""
    first_aggs = [
        F.first(name).alias(name)
        for name in parse.columns
        if name not in (*_PHRASE_KEY, "copies", "reach")
    ]
    dictionary = saved(
        parse.groupBy(*_PHRASE_KEY).agg(F.sum("copies").alias("copies"), *first_aggs)
    )
    duplicates = parse.join(
        dictionary.filter(F.col("copies") > 1), _PHRASE_KEY, "left_semi"
    )
    shared_anchors = saved(
        dictionary.groupBy("anchor").count().filter(F.col("count") > 1)
    )
    spans = duplicates.select(
        *DOC_KEY, "start", (F.col("start") + F.col("reach")).alias("end")
    )
    return spans, dictionary.join(shared_anchors, "anchor", "left_semi").drop(
        "digest", "copies"
    )


def _attach_phrase_text(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``text`` column to ``phrases``, reading each document once."""

    def extract_phrases(
        text: bytes, starts: list[int], sizes: list[int]
    ) -> list[bytes]:
        return [text[start : start + size] for start, size in zip(starts, sizes)]

    phrases_by_doc = phrases.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("anchor", "start", "size", "lead")).alias("phrase")
    )
    phrase_texts = make_row_udf(texts.sparkSession, extract_phrases, "array<binary>")(
        "text", "phrase.start", "phrase.size"
    )
    rows = texts.join(phrases_by_doc, DOC_KEY).withColumn("text", phrase_texts)
    return rows.select(*DOC_KEY, F.inline(F.arrays_zip("phrase", "text"))).select(
        *DOC_KEY, "phrase.*", "text"
    )


def _split_into_cells(phrases: DataFrame, width: int, length: int) -> DataFrame:
    """Split ``phrases`` into smaller phrases (cells) of at most ``width`` windows each.

    Windows are grouped by their offset from the anchor, which is the same for identical windows. All
    windows in a cell share ``length - width + 1`` bytes, which become the new anchor.
    """
    anchor_offset = F.col("lead")
    cell = F.col("cell")
    last_window = F.col("size") - length
    cell_indices = F.sequence(
        F.floor((anchor_offset - last_window) / width), F.floor(anchor_offset / width)
    )
    cells = phrases.withColumn("cell", F.explode(cell_indices))
    max_start = anchor_offset - cell * width
    min_start = F.greatest(max_start - width + 1, F.lit(0))
    size = F.least(max_start, last_window) - min_start + length
    text = F.substring("text", min_start + 1, size)
    return cells.select(
        *DOC_KEY,
        F.xxhash64(cell, F.substring("text", max_start + 1, length - width + 1)).alias(
            "anchor"
        ),
        F.xxhash64(text).alias("digest"),
        (F.col("start") + min_start).alias("start"),
        size.alias("size"),
        (anchor_offset - min_start).alias("lead"),
        F.lit(1).alias("copies"),
        size.alias("reach"),
        text.alias("text"),
    )


def _find_shared_windows(
    phrases: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the spans of windows that occur in more than one of ``phrases``."""

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, length)

    n_shards = math.ceil((phrases.agg(F.sum("size")).first()[0] or 1) / shard_bytes)
    shards = phrases.select(
        F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard"),
        *DOC_KEY,
        "start",
        "text",
    )
    span_schema = "id_hash long, text_hash long, start long, end long"
    return (
        spread(shards, "shard").groupBy("shard").applyInArrow(search_shard, span_schema)
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    phrases = shard["text"].to_pylist()
    text = b"".join(phrases)
    sizes = np.fromiter(map(len, phrases), int, len(phrases))
    ends = sizes.cumsum()
    order = sorted_suffixes(
        text,
        np.flatnonzero(ends.repeat(sizes) - np.arange(len(text)) >= length),
        length,
    )

    windows = sliding_window_view(np.frombuffer(text, np.uint8), length)
    is_duplicate = np.zeros(len(text), bool)
    batch_size = _COMPARISON_BATCH_BYTES // length
    for start in range(0, len(order), batch_size):
        positions = order[start : start + batch_size + 1]
        batch_windows = windows[positions]
        is_equal = (batch_windows[1:] == batch_windows[:-1]).all(axis=1)
        is_duplicate[positions[1:][is_equal]] = is_duplicate[
            positions[:-1][is_equal]
        ] = True

    phrase_indices = np.where(is_duplicate, np.arange(len(phrases)).repeat(sizes), -1)
    boundaries = _find_run_boundaries(phrase_indices[1:] != phrase_indices[:-1])
    start, stop = (
        boundaries[:-1][is_duplicate[boundaries[:-1]]],
        boundaries[1:][is_duplicate[boundaries[:-1]]],
    )
    offsets = (shard["start"].to_numpy() - (ends - sizes))[phrase_indices[start]]
    keys = {name: shard[name].take(phrase_indices[start]) for name in DOC_KEY}
    return pa.table(
        {**keys, "start": start + offsets, "end": stop + length - 1 + offsets}
    )


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge sorted spans that overlap or touch, and return the merged spans and the text with them removed."""
    merged: list[tuple[int, int]] = []
    for start, end in zip(starts or (), ends or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    boundaries = [0, *(boundary for span in merged for boundary in span), len(text)]
    return merged, b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
