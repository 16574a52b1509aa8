"""Exact ranks and quantiles over groups of any size.

Both ``percentile`` and a window ordered by value process an entire group in one task. This module
first aggregates by value, then range-partitions the distinct values and ranks the partitions in
parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.operators.joins import broadcast_if_small
from gapline.session import materialize

# The rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY of the group's row count.
SKETCH_ACCURACY = 10_000

# Maximum number of values to hold and sort in a single task.
IN_MEMORY_LIMIT = 2_000_000


def cumulative_counts(
    rows: DataFrame, groups: Sequence[str], value: str, **counts: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with running totals in value order.

    Each named aggregate ``c`` produces three columns: ``c`` at this value, ``c_below`` over the group's
    smaller values and ``c_total`` over the whole group. Group columns and values must not be NULL.
    """
    counts_df = rows.groupBy(*groups, value).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    # Range boundaries are sampled, so materialize to give both branches below the same partitioning.
    partitioned_df = materialize(
        counts_df.repartitionByRange(*groups, value).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    # A group has at most one row per shuffle partition here.
    group_window = Window.partitionBy(*groups)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    range_totals_df = partitioned_df.groupBy(*groups, "_range").agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    offsets_df = range_totals_df.select(
        *groups,
        "_range",
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"{name}_below")
            for name in counts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in counts),
    )

    value_window = (
        Window.partitionBy(*groups, "_range")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counts_below = {
        f"{name}_below": F.col(f"{name}_below")
        + F.sum(name).over(value_window)
        - F.col(name)
        for name in counts
    }
    return (
        partitioned_df.join(offsets_df, [*groups, "_range"])
        .withColumns(counts_below)
        .drop("_range")
    )


def sketched_quantiles(
    rows: DataFrame, groups: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute each group's exact value count ``n`` and approximate quantiles at ``levels`` in one pass."""
    return _aggregate_quantiles(
        rows,
        groups,
        value,
        levels,
        F.percentile_approx(value, list(levels.values()), SKETCH_ACCURACY),
    )


def exact_quantiles(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    in_memory_limit: int = IN_MEMORY_LIMIT,
) -> DataFrame:
    """Compute the value count ``n`` and linearly interpolated quantiles for each group with non-null values.

    Uses Spark's built-in ``percentile`` when there are at most ``in_memory_limit`` values in total. ``rows``
    is scanned more than once, so materialize it first if it is expensive to compute.
    """
    non_null_df = rows.select(*groups, value).filter(F.col(value).isNotNull())
    if non_null_df.count() <= in_memory_limit:
        return _aggregate_quantiles(
            non_null_df,
            groups,
            value,
            levels,
            F.percentile(value, list(levels.values())),
        )

    def get_value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= rank, F.col(value)))

    def interpolate_quantile(level: float) -> Column:
        position = (F.col("n_total") - 1) * level
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    ranked_df = cumulative_counts(
        _snap_to_brackets(non_null_df, groups, value, levels),
        groups,
        value,
        n=F.count("*"),
    )
    quantiles = (
        interpolate_quantile(level).alias(name) for name, level in levels.items()
    )
    return (
        ranked_df.groupBy(*groups, "n_total")
        .agg(*quantiles)
        .withColumnRenamed("n_total", "n")
    )


def _aggregate_quantiles(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    names: Iterable[str],
    quantiles: Column,
) -> DataFrame:
    summary_df = rows.groupBy(*groups).agg(
        F.count(value).alias("n"), quantiles.alias("_quantiles")
    )
    return summary_df.select(
        *groups,
        "n",
        *(F.get("_quantiles", index).alias(name) for index, name in enumerate(names)),
    )


def _snap_to_brackets(
    rows: DataFrame, groups: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Bracket each requested quantile and snap values outside all brackets to a bracket edge.

    The brackets come from approximate quantiles and are guaranteed to contain the ranks adjacent to each level.
    Snapping preserves the sort order, and so the values at those ranks, while leaving few distinct values
    to shuffle. Groups too small for the margin to span a row are left unchanged.
    """
    margin = 4 / SKETCH_ACCURACY
    edges = [
        edge
        for level in sorted(levels.values())
        for edge in (max(level - margin, 0.0), min(level + margin, 1.0))
    ]
    approx_edges = F.when(
        F.count("*") >= SKETCH_ACCURACY,
        F.percentile_approx(value, edges, SKETCH_ACCURACY),
    )
    brackets_df = rows.groupBy(*groups).agg(approx_edges.alias("_edges"))

    original = F.col(value)
    snap_candidates = [
        F.when(
            original <= F.get("_edges", start + 1),
            F.greatest(original, F.get("_edges", start)),
        )
        for start in range(0, len(edges), 2)
    ]
    snapped = F.coalesce(*snap_candidates, F.get("_edges", len(edges) - 1), original)
    return rows.join(broadcast_if_small(brackets_df), list(groups)).select(
        *groups, snapped.alias(value)
    )
