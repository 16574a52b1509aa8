"""Shuffle one integer pair per word of a corpus without the overhead of one Spark row per pair.

Each task packs all pairs for the same bucket into one row. The data is stored as byte planes (all first
bytes, then all second bytes, and so on) so that small or slowly changing values compress well in the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.llm.chunks import find_run_starts
from gapline.llm.frames import get_shuffle_partitions

PACKED_PAIRS_SCHEMA = "bucket int, pairs binary"

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_PAIR_BYTES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the bucket count for the words in column ``text`` so that each bucket fits in memory.

    The count is a multiple of the shuffle partition count, so every task gets the same number of buckets.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    return n_partitions * math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET / n_partitions)


def per_bucket(
    packed: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``function`` to all rows of each bucket. Buckets are assigned to partitions round-robin, not by hash."""
    repartitioned = packed.repartitionById(
        get_shuffle_partitions(packed.sparkSession), "bucket"
    )
    return repartitioned.groupBy("bucket").applyInArrow(function, schema)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash 64-bit keys evenly across buckets, regardless of patterns in the keys."""
    return (keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)).view(
        np.int64
    ) % n_buckets


def pack_pairs(
    buckets: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack 64-bit keys and values into one ``PACKED_PAIRS_SCHEMA`` row per bucket, preserving their order."""
    sort_indices = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = find_run_starts(buckets[sort_indices])
    pairs = (
        np.column_stack([keys[sort_indices], values[sort_indices]])
        .astype("<i8", copy=False)
        .view(np.uint8)
    )
    byte_planes = [part.T.tobytes() for part in np.split(pairs, bucket_starts)[1:]]
    return pa.record_batch(
        {
            "bucket": buckets[sort_indices[bucket_starts]].astype(np.int32),
            "pairs": pa.array(byte_planes, pa.binary()),
        }
    )


def unpack_pairs(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``PACKED_PAIRS_SCHEMA`` rows into key and value arrays."""
    byte_planes = np.hstack(
        [
            np.frombuffer(part.as_buffer(), np.uint8).reshape(_PAIR_BYTES, -1)
            for part in packed["pairs"]
        ]
    )
    keys, values = (
        np.ascontiguousarray(half.T).view("<i8").ravel()
        for half in np.split(byte_planes, 2)
    )
    return keys, values
