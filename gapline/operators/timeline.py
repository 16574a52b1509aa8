"""Time series joins that merge both sides into one timeline per key.

Each join is a union followed by one window. It takes a single shuffle on the key and linear work, whereas an
inequality join would be quadratic per key. The result stays partitioned by key and sorted by date,
so downstream windows need no further shuffle or sort.

Inputs must have a bounded number of rows per key and date. The size of each window partition is then
bounded by the calendar (366 days a year), regardless of table size. Feeds and requests can be skewed
toward one key, so deduplicate them by key and date first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left_df: DataFrame,
    right_dfs: Mapping[str, DataFrame],
    key: str = "symbol",
    on: str = "date",
    inclusive: bool = False,
) -> DataFrame:
    """Join each left row to the latest earlier row of every right DataFrame, with no lookback limit.

    ``right_dfs`` is keyed by the name of each DataFrame's date column. Matches are taken as whole rows, so their
    NULLs are never filled from older rows. Unmatched left rows are retained. With ``inclusive``, rows on the
    same date also match.
    """
    timeline_df = left_df.withColumn("_is_row", F.lit(True))
    for date_col, right_df in right_dfs.items():
        payload = F.struct(*(name for name in right_df.columns if name != key)).alias(
            f"_{date_col}"
        )
        payload_df = right_df.select(
            key, F.col(date_col).alias(on), F.lit(False).alias("_is_row"), payload
        )
        timeline_df = timeline_df.unionByName(payload_df, allowMissingColumns=True)

    tiebreaker = F.asc("_is_row") if inclusive else F.desc("_is_row")
    asof_window = (
        Window.partitionBy(key)
        .orderBy(on, tiebreaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = {
        f"_{date_col}": F.last(f"_{date_col}", ignorenulls=True).over(asof_window)
        for date_col in right_dfs
    }
    return (
        timeline_df.withColumns(matches)
        .filter("_is_row")
        .select(*left_df.columns, *(f"{name}.*" for name in matches))
    )


def same_day_join(
    left_df: DataFrame, right_df: DataFrame, key: str = "symbol", on: str = "date"
) -> DataFrame:
    """Left join on key and date. Both inputs must be unique on that pair.

    A regular join would shuffle ``left_df`` by key and date, and the next window would reshuffle it by key.
    """
    payload_df = right_df.select(
        key,
        on,
        F.struct(*(name for name in right_df.columns if name not in (key, on))).alias(
            "_entry"
        ),
    )
    timeline_df = left_df.withColumn("_is_row", F.lit(True)).unionByName(
        payload_df, allowMissingColumns=True
    )
    date_window = Window.partitionBy(key).orderBy(on, F.asc_nulls_first("_is_row"))
    match = F.when(
        F.lag(on).over(date_window) == F.col(on), F.lag("_entry").over(date_window)
    )
    return (
        timeline_df.withColumn("_entry", match)
        .filter("_is_row")
        .select(*left_df.columns, "_entry.*")
    )


def overlay_updates(
    base_df: DataFrame,
    updates_df: DataFrame,
    flag: str,
    key: str = "symbol",
    on: str = "date",
) -> DataFrame:
    """Upsert whole rows from ``updates_df`` into ``base_df``, marking them in the ``flag`` column."""
    timeline_df = base_df.withColumn(flag, F.lit(False)).unionByName(
        updates_df.withColumn(flag, F.lit(True))
    )
    is_replaced = (
        F.lead(on).over(Window.partitionBy(key).orderBy(on, flag)).eqNullSafe(F.col(on))
    )
    return (
        timeline_df.withColumn("_replaced", is_replaced)
        .filter(~F.col("_replaced"))
        .drop("_replaced")
    )


def with_run_lengths(
    df: DataFrame, column: str, output_col: str, key: str = "symbol", on: str = "date"
) -> DataFrame:
    """Add ``output_col``, counting consecutive rows with the same ``column`` value through the current row."""
    date_window = Window.partitionBy(key).orderBy(on)
    row_number = F.row_number().over(date_window).cast("bigint")
    run_starts_df = df.withColumn(
        output_col,
        F.when(F.col(column) == F.lag(column).over(date_window), None).otherwise(
            row_number
        ),
    )
    run_start = F.max(output_col).over(
        date_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return run_starts_df.withColumn(output_col, row_number - run_start + 1)


def lag_non_null(
    column: str, offset: int, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Return the ``offset``-th non-null value before the current row."""
    return _offset_ignoring_nulls("lag", column, offset, partition_cols, order_cols)


def lead_non_null(
    column: str, offset: int, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Return the ``offset``-th non-null value after the current row."""
    return _offset_ignoring_nulls("lead", column, offset, partition_cols, order_cols)


def _offset_ignoring_nulls(
    function_name: str,
    column: str,
    offset: int,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
) -> Column:
    """Build a ``lag`` or ``lead`` expression with IGNORE NULLS, which is only available through SQL."""
    window = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)}"
    )
    return F.expr(f"{function_name}({column}, {offset}) IGNORE NULLS OVER ({window})")
