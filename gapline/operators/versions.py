"""Deduplication of versioned records and upserts into a table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.operators.bloom import BYTES_PER_KEY, BloomFilter
from gapline.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast

# Number of salt buckets used to distribute the versions of a single key.
_N_SALT_BUCKETS = 1024


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``order_cols``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_cols)).alias("_winner")
    )
    return latest_df.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def flag_latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for the latest record of each key. NULL keys are treated as equal.

    Rows are first ranked within salt buckets, so only each bucket's latest row is shuffled to the key's final task.
    """
    newest_first = [F.desc(name) for name in order_cols]
    is_latest_in_bucket = (
        F.row_number().over(Window.partitionBy(*keys, "_group").orderBy(*newest_first))
        == 1
    )
    final_bucket = -1
    return (
        df.withColumn("_group", F.pmod(F.xxhash64(*order_cols), F.lit(_N_SALT_BUCKETS)))
        .withColumn(
            "_group",
            F.when(is_latest_in_bucket, final_bucket).otherwise(F.col("_group")),
        )
        .withColumn(flag_col, is_latest_in_bucket & (F.col("_group") == final_bucket))
        .drop("_group")
    )


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Merge ``updates_df`` into ``target_df``; both must be unique on ``keys``.

    Columns present in ``updates_df`` overwrite the target, even with NULL. Other columns keep their existing
    values. The ``action`` column records whether each row was 'inserted', 'updated' or 'kept'.

    Only rows that may change are shuffled; the rest pass straight from the scan to the result. The target is split
    by broadcasting the update keys if they are small enough, and otherwise by a Bloom filter with the same size limit.
    ``updates_df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    keys = list(keys)
    update_keys_df = updates_df.select(
        *(F.col(name).cast(target_df.schema[name].dataType) for name in keys)
    )
    if fits_broadcast(update_keys_df, max_broadcast_bytes):
        candidates_df, unchanged_df = (
            target_df.join(F.broadcast(update_keys_df), keys, how)
            for how in ("left_semi", "left_anti")
        )
    else:
        may_change = _build_bloom_predicate(update_keys_df, max_broadcast_bytes)
        candidates_df = target_df.filter(may_change)
        unchanged_df = target_df.filter(~may_change)
    return _merge(
        candidates_df.select(target_df.columns), updates_df, keys
    ).unionByName(unchanged_df.withColumn("action", F.lit("kept")))


def _build_bloom_predicate(keys_df: DataFrame, max_bytes: int) -> Column:
    """Build a predicate matching ``keys_df``, with some false positives, from a Bloom filter of up to ``max_bytes``.

    Feeds are skewed toward a few recent dates, with sparse restatements of the rest. If the keys exceed the filter's
    capacity, the highest-volume dates bypass it and always match, keeping the false positive rate low elsewhere.
    """
    date_col = next(
        (F.col(name) for name, dtype in keys_df.dtypes if dtype == "date"), None
    )
    is_hot_day = F.lit(False)
    if date_col is not None:
        daily_counts = sorted(
            keys_df.groupBy(F.unix_date(date_col)).count().dropna().collect(),
            key=lambda row: row[::-1],
        )
        cumulative_bytes = accumulate(
            n_keys * BYTES_PER_KEY for _, n_keys in daily_counts
        )
        hot_days = [
            day
            for (day, _), n_bytes in zip(daily_counts, cumulative_bytes)
            if n_bytes > max_bytes
        ]
        is_hot_day = F.unix_date(date_col).isin(hot_days).eqNullSafe(True)
    return is_hot_day | BloomFilter.of(
        keys_df.filter(~is_hot_day), max_bytes
    ).might_contain(*keys_df.columns)


def _merge(target_df: DataFrame, updates_df: DataFrame, keys: list[str]) -> DataFrame:
    update_cols = [name for name in updates_df.columns if name not in keys]
    source_df = updates_df.select(*keys, F.struct(*update_cols).alias("_update"))
    joined_df = target_df.withColumn("_stored", F.lit(True)).join(
        source_df, keys, "full"
    )

    is_unchanged = F.col("_update").isNull()
    merged_cols = {
        name: F.when(is_unchanged, F.col(name)).otherwise(F.col(f"_update.{name}"))
        for name in update_cols
    }
    action = (
        F.when(is_unchanged, "kept")
        .when(F.col("_stored"), "updated")
        .otherwise("inserted")
    )
    return joined_df.withColumns(merged_cols).select(
        *target_df.columns, action.alias("action")
    )
