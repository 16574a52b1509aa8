"""Deduplicate passages that also occur in an earlier document.

Every fixed-length word window gets a Rabin-Karp hash. Equal hashes are shuffled to the same bucket, where
occurrences outside the earliest document are flagged as duplicates. The duplicate hashes are then joined
back to their documents, and the matching windows are merged into maximal intervals.

Hashes are deduplicated within each task before the shuffle. For a very common passage, only the task's
earliest document is sent to the passage's buckets, which avoids hot buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gapline.llm.buckets import (
    PACKED_PAIRS_SCHEMA,
    estimate_bucket_count,
    assign_buckets,
    pack_pairs,
    per_bucket,
    unpack_pairs,
)
from gapline.llm.chunks import batch_by_size, find_run_starts
from gapline.llm.frames import (
    limit_arrow_batch_bytes,
    make_batch_udf,
    saved,
    unpack_rows,
    utf8,
)
from gapline.llm.rabin_karp import RabinKarp, iter_word_chunks

_WINDOWS_PER_CHUNK = 2**19
_DEDUP_RESULT_SCHEMA = (
    "n_words long, removed_words array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``n_words``, ``removed_words`` and ``kept_text``.

    A word is removed if it is in a window of ``window_words`` words that also occurs in a document with a smaller
    integer id. Windows are matched against the original input. ``removed_words`` lists the maximal runs of removed
    words as zero-based, end-exclusive (start, end) pairs, and ``kept_text`` joins the rest with single spaces.

    Words are split on ASCII whitespace and compared exactly. NULL text has no words. Rows with the same id are
    not deduplicated against each other, and rows with a NULL id are excluded from matching. Every row is
    returned exactly once, so empty input returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.struct("*").alias("row")
    )
    text = utf8(F.col("row")[text_col])
    duplicate_hashes = saved(
        find_repeated_hashes(
            rows.select("id", text.alias("text")).dropna(), window_words
        )
    )

    deduplicate = partial(
        _deduplicate_batch,
        window_words,
        to_arrow_type(DataType.fromDDL(_DEDUP_RESULT_SCHEMA)),
    )
    dedup_result = make_batch_udf(docs.sparkSession, deduplicate, _DEDUP_RESULT_SCHEMA)(
        text, "hashes"
    )
    return unpack_rows(
        rows.join(duplicate_hashes, "id", "left").withColumn("remains", dedup_result),
        n_words=F.col("remains.n_words"),
        removed_words=F.col("remains.removed_words"),
        kept_text=F.col("remains.kept").cast("string"),
    )


def find_repeated_hashes(texts: DataFrame, window_words: int) -> DataFrame:
    """Return, per ``id``, the window ``hashes`` that also occur under a smaller id. Ids with none are omitted."""
    limit_arrow_batch_bytes(texts.sparkSession)
    n_buckets = estimate_bucket_count(texts)

    def rebucket_duplicates_by_id(bucket: pa.Table) -> pa.Table:
        fingerprints, ids = unpack_pairs(bucket)
        if bucket["bucket"][0].as_py() < n_buckets:
            is_duplicate, _ = _find_duplicate_windows(fingerprints, ids)
            fingerprints = fingerprints[is_duplicate]
            ids = ids[is_duplicate]
        return pa.table(pack_pairs(assign_buckets(ids, n_buckets), fingerprints, ids))

    windows = texts.mapInArrow(
        partial(bucketed_windows, window_words, n_buckets), PACKED_PAIRS_SCHEMA
    )
    duplicates = per_bucket(windows, rebucket_duplicates_by_id, PACKED_PAIRS_SCHEMA)
    return per_bucket(duplicates, _group_hashes_by_id, "id long, hashes array<long>")


def bucketed_windows(
    window_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprint and id of every window in a partition, once per chunk and document.

    Windows are bucketed by hash. Those already found to be duplicates within their chunk need no further
    comparison, so they are bucketed by id into a second set of ``n_buckets`` buckets.
    """
    hasher = RabinKarp(window_words)
    rows = (
        row
        for batch in batches
        for row in zip(batch["id"].to_pylist(), batch["text"].to_pylist())
    )
    hashed = (
        (*hashes, np.full(len(hashes.routes), doc_id))
        for doc_id, text in rows
        for hashes in hasher.hashes(text)
    )
    for chunk in batch_by_size(
        hashed, lambda columns: len(columns[0]), _WINDOWS_PER_CHUNK
    ):
        fingerprints, routing_hashes, ids = map(np.concatenate, zip(*chunk))
        is_duplicate, is_first = _find_duplicate_windows(fingerprints, ids)
        buckets = (
            assign_buckets(np.where(is_duplicate, ids, routing_hashes), n_buckets)
            + n_buckets * is_duplicate
        )
        should_emit = is_duplicate | is_first
        yield pack_pairs(
            buckets[should_emit], fingerprints[should_emit], ids[should_emit]
        )


def merge_windows(starts: np.ndarray, window_words: int) -> list[tuple[int, int]]:
    """Merge the windows at ``starts``, which must be in ascending order, into maximal intervals."""
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window_words) + 1)
    return [(int(run[0]), int(run[-1]) + window_words) for run in runs if len(run)]


def _find_duplicate_windows(
    fingerprints: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: windows that also occur under a smaller id, and one smallest-id window per fingerprint."""
    order = np.argsort(fingerprints)
    group_starts = find_run_starts(fingerprints[order])
    ordered_ids = ids[order]
    counts = np.diff(group_starts, append=len(order))
    exceeds_min_id = ordered_ids > np.minimum.reduceat(
        ordered_ids, group_starts
    ).repeat(counts)
    is_duplicate, is_first = np.zeros((2, len(order)), bool)
    is_duplicate[order[exceeds_min_id]] = True
    is_first[np.maximum.reduceat(np.where(exceeds_min_id, -1, order), group_starts)] = (
        True
    )
    return is_duplicate, is_first


def _group_hashes_by_id(bucket: pa.Table) -> pa.Table:
    fingerprints, ids = unpack_pairs(bucket)
    order = np.argsort(ids)
    group_starts = find_run_starts(ids[order])
    hashes = pa.ListArray.from_arrays(
        np.append(group_starts, len(ids)).astype(np.int32), fingerprints[order]
    )
    return pa.table({"id": ids[order[group_starts]], "hashes": hashes})


def _deduplicate_batch(
    window_words: int, result: pa.DataType, texts: pa.Array, repeated: pa.Array
) -> pa.Array:
    hasher = RabinKarp(window_words)

    def deduplicate_text(
        text: bytes, hashes: pa.ListScalar
    ) -> tuple[int, list[tuple[int, int]], bytes]:
        if not hashes.is_valid:
            return _remove_word_intervals(text, [])
        fingerprints = np.concatenate(
            [
                np.empty(0, np.int64),
                *(chunk.fingerprints for chunk in hasher.hashes(text)),
            ]
        )
        return _remove_word_intervals(
            text,
            merge_windows(
                np.flatnonzero(np.isin(fingerprints, hashes.values.to_numpy())),
                window_words,
            ),
        )

    return pa.array(list(map(deduplicate_text, texts.to_pylist(), repeated)), result)


def _remove_word_intervals(
    text: bytes, intervals: list[tuple[int, int]]
) -> tuple[int, list[tuple[int, int]], bytes]:
    keep_mask = np.ones((len(text) + 1) // 2, bool)
    for start, end in intervals:
        keep_mask[start:end] = False
    n_words, output_chunks = 0, []
    for words in iter_word_chunks(text):
        output_chunks.append(
            b" ".join(
                compress(words, keep_mask[n_words : n_words + len(words)].tobytes())
            )
        )
        n_words += len(words)
    return n_words, intervals, b" ".join(filter(None, output_chunks))
