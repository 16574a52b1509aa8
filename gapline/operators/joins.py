"""Join helpers for size-checked broadcasts and salting of skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.session import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 100_000

# Caps the broadcast list of hot keys. Any excluded key has less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 32


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is at most ``max_bytes``. Triggers a full scan."""
    size_bytes = (
        df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return size_bytes <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its size is at most ``max_bytes``.

    Without the hint, Spark would learn the size only after starting to shuffle the large side of the join.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def select_distinct_keys(
    df: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the distinct values of ``key``, broadcast if small so that a semi-join can filter at scan time."""
    return broadcast_if_small(df.select(key).distinct(), max_bytes)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the join keys that are skewed in ``df``.

    A key with more than ``rows_per_task`` rows is split into as many salt buckets as needed, and only its
    ``lookup_df`` rows are replicated to each bucket. Salts are row hashes, so task retries are deterministic.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    keys = list(keys)
    bucket_counts_df = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_parts")
    )
    hot_keys_df = F.broadcast(
        bucket_counts_df.filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"), *keys)
        .limit(_MAX_HOT_KEYS)
    )

    n_buckets = F.coalesce("_parts", F.lit(1))
    row_hash = F.xxhash64(*df.columns)
    has_null_key = reduce(operator.or_, (F.col(key).isNull() for key in keys))
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_buckets))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    if how == "inner":
        # Force a sort-merge join: broadcasting the salted side would put all buckets of a hot key in one task.
        salted_df = salted_df.hint("merge")
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
