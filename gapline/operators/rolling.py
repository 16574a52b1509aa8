"""Rolling means and standard deviations over a fixed number of preceding rows.

Spark re-aggregates a sliding frame for every row, so long windows dominate the cost of feature computation.
Running sums would be cheap, but a single huge value would degrade their precision for the rest of a series.
Both functions here avoid long window frames without that loss of precision.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGREGATES = {"mean": F.avg, "stddev": F.stddev_samp}

# Relative rounding error of a pooled mean. It must not give constant values a nonzero standard deviation.
_ROUNDING_ERROR = 2e-15


class TrailingStatistic(NamedTuple):
    """A ``statistic`` of ``column`` over the preceding ``length`` rows; NULL with fewer than ``at_least`` values."""

    statistic: Literal["mean", "stddev"]
    column: str
    length: int
    at_least: int


def with_trailing_stats(
    df: DataFrame,
    stats: Mapping[str, TrailingStatistic],
    partition_cols: Sequence[str],
    order_col: str = "date",
) -> DataFrame:
    """Add a column for each trailing statistic in ``stats``, computed per series.

    Uses a single short sliding frame whose size is the GCD of the window lengths. Longer windows are
    computed by pooling the counts, means and variances of consecutive blocks of that size.
    """
    block_size = math.gcd(*(stat.length for stat in stats.values()))
    date_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    block_window = date_window.rowsBetween(-block_size, -1)

    # Flat, non-null columns keep the generated code small enough for the JVM to compile.
    base_moments, lagged_moments, blocks = {}, {}, {}
    for name, stat in stats.items():
        blocks[name] = [
            _MomentColumns.of(stat.column, offset)
            for offset in range(0, stat.length, block_size)
        ]
        base_block, *lagged_blocks = blocks[name]
        for moment_col, agg_fn in zip(base_block, (F.count, F.avg, F.var_pop)):
            base_moments[moment_col] = F.coalesce(
                agg_fn(stat.column).over(block_window), F.lit(0.0)
            )
        for index, block in enumerate(lagged_blocks, start=1):
            for moment_col, source_col in zip(block, base_block):
                lagged_moments[moment_col] = F.lag(
                    source_col, index * block_size, 0.0
                ).over(date_window)

    df = df.withColumns(base_moments).withColumns(lagged_moments)
    for name, stat in stats.items():
        df = _with_pooled_statistic(df, name, stat, blocks[name])
    return df.drop(*base_moments, *lagged_moments)


def compute_trailing_stats_at(
    df: DataFrame,
    marker_col: str,
    stats: Mapping[str, TrailingStatistic],
    partition_cols: Sequence[str],
    order_col: str = "date",
) -> DataFrame:
    """Compute trailing statistics only for rows where ``marker_col`` is not NULL.

    Much cheaper than ``with_trailing_stats`` when few rows are marked. Marked rows are numbered, each input row is
    replicated for the marked rows whose windows include it, and the result is aggregated without another shuffle.
    """
    date_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    frame_ends = {"_so_far": Window.currentRow, "_total": Window.unboundedFollowing}
    numbered_df = df.withColumns(
        {
            name: F.count(marker_col).over(
                date_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )
    marker_count = F.col("_so_far")
    lengths = sorted({stat.length for stat in stats.values()})
    marker_bounds = {
        f"_reach_{length}": F.coalesce(
            F.lead(marker_count, length).over(date_window), "_total"
        )
        for length in lengths
    }
    first_marker = marker_count + F.isnull(marker_col).cast("int")
    last_marker = F.col(f"_reach_{lengths[-1]}")
    in_window_df = (
        numbered_df.filter(first_marker <= F.col("_total"))
        .withColumns(marker_bounds)
        .filter(first_marker <= last_marker)
    )
    exploded_df = in_window_df.withColumn(
        "_number", F.explode(F.sequence(first_marker, last_marker))
    )

    is_target_row = F.col("_number") == marker_count

    def build_aggregate(stat: TrailingStatistic) -> Column:
        value = F.when(
            ~is_target_row & (F.col("_number") <= F.col(f"_reach_{stat.length}")),
            F.col(stat.column),
        )
        return F.when(
            F.count(value) >= stat.at_least, _AGGREGATES[stat.statistic](value)
        )

    passthrough_cols = (
        F.max(F.when(is_target_row, F.col(name))).alias(name)
        for name in df.columns
        if name not in partition_cols
    )
    stat_cols = (build_aggregate(stat).alias(name) for name, stat in stats.items())
    return (
        exploded_df.groupBy(*partition_cols, "_number")
        .agg(*passthrough_cols, *stat_cols)
        .select(*df.columns, *stats)
    )


class _MomentColumns(NamedTuple):
    """Column names for the count, mean and variance of one block of rows."""

    n: str
    mean: str
    variance: str

    @classmethod
    def of(cls, column: str, offset: int) -> _MomentColumns:
        return cls(*(f"_{column}_{moment}_{offset}" for moment in cls._fields))

    def squares_around(self, center_col: str) -> Column:
        return F.expr(
            f"{self.n} * ({self.variance} + ({self.mean} - {center_col}) * ({self.mean} - {center_col}))"
        )


def _with_pooled_statistic(
    df: DataFrame,
    output_col: str,
    stat: TrailingStatistic,
    blocks: Sequence[_MomentColumns],
) -> DataFrame:
    n = sum(F.col(block.n) for block in blocks)
    mean = F.when(
        n >= stat.at_least,
        sum(F.col(block.n) * F.col(block.mean) for block in blocks) / n,
    )
    if stat.statistic == "mean":
        return df.withColumn(output_col, mean)
    stddev = F.sqrt(
        F.try_divide(sum(block.squares_around("_mean") for block in blocks), n - 1)
    )
    denoised = F.when(
        F.col(output_col) <= F.abs("_mean") * _ROUNDING_ERROR, 0.0
    ).otherwise(F.col(output_col))
    return (
        df.withColumn("_mean", mean)
        .withColumn(output_col, stddev)
        .withColumn(output_col, denoised)
        .drop("_mean")
    )
