"""Bounded state for a stream of bars: each symbol's most recent bars and the values to forward-fill into them.

A symbol's next-bar features depend on its last ``FEATURE_LOOKBACK_BARS`` bars, plus the last valid close and
volume before them. Its tail holds exactly these bars, so the state size is independent of history length. A batch
that appends or corrects recent bars needs only the tail. The full history is read only for symbols that have no
tail yet or that receive a late bar dated before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.features.bars import FEATURE_LOOKBACK_BARS
from gapline.functions.numeric import finite
from gapline.operators.joins import broadcast_if_small
from gapline.operators.versions import get_latest_records
from gapline.schemas import Table
from gapline.session import materialize
from gapline.sources.store import Transaction


def build_state_table(history_table: Table, suffix: str, **extra_columns: str) -> Table:
    """Define a state table with one row per symbol: ``bars`` from ``history_table``, plus ``extra_columns``."""
    fields = ", ".join(
        f"`{name}`: {dtype}"
        for name, dtype in history_table.columns.items()
        if name != "symbol"
    )
    return Table(
        name=f"{history_table.name.removesuffix('_bars')}_{suffix}",
        key=("symbol",),
        columns={
            "symbol": "string",
            "bars": f"array<struct<{fields}>>",
            **extra_columns,
            "revision": "bigint",
        },
        newest_by=("revision",),
        symbol_buckets=history_table.symbol_buckets,
    )


def build_tail_table(history_table: Table) -> Table:
    """Define the tail state table for a bar history table.

    ``bars`` holds every bar on or after ``since``, plus up to two earlier ones. ``n_dropped`` counts the evicted bars.
    """
    return build_state_table(history_table, "tails", since="date", n_dropped="bigint")


def update_tails(
    transaction: Transaction,
    history_table: Table,
    batch: DataFrame,
    close_column: str,
    revision: int,
) -> DataFrame:
    """Merge a batch of bar versions into the history and tail tables, and return the tails of the batch's symbols.

    Like ``Transaction.merge``, this is idempotent and independent of batch order.
    """
    tail_table = build_tail_table(history_table)
    incoming_bars = materialize(
        get_latest_records(
            history_table.conform(batch), history_table.key, history_table.newest_by
        )
    )

    earliest_dates = broadcast_if_small(
        incoming_bars.groupBy("symbol").agg(F.min("date").alias("earliest"))
    )
    tail_covers_batch = (F.col("n_dropped") == 0) | (
        F.col("earliest") >= F.col("since")
    )
    reusable_tails = materialize(
        transaction.read(tail_table, earliest_dates.select("symbol"))
        .join(earliest_dates, "symbol")
        .filter(tail_covers_batch)
    )
    versions = explode_tail_bars(reusable_tails).unionByName(
        incoming_bars, allowMissingColumns=True
    )

    symbols_to_rebuild = broadcast_if_small(
        incoming_bars.select("symbol")
        .distinct()
        .join(reusable_tails, "symbol", "left_anti")
    )
    if not symbols_to_rebuild.isEmpty():
        versions = versions.unionByName(
            transaction.read(history_table, symbols_to_rebuild),
            allowMissingColumns=True,
        )
    # Merge after reading the history, otherwise the incoming bars would be included twice.
    transaction.merge(history_table, incoming_bars, unique=True)

    updated_tails = materialize(
        _trim_to_tails(versions, history_table, close_column).withColumn(
            "revision", F.lit(revision)
        )
    )
    transaction.merge(tail_table, updated_tails, unique=True)
    return updated_tails


def explode_tail_bars(tails: DataFrame) -> DataFrame:
    """Explode ``tails`` into one row per bar, keeping each symbol's ``n_dropped``."""
    return tails.select("symbol", "n_dropped", F.inline("bars"))


def _trim_to_tails(
    versions: DataFrame, history_table: Table, close_column: str
) -> DataFrame:
    """Build tails from up to two versions per bar in one shuffle. Only bars from existing tails have ``n_dropped``."""
    latest_first_window = Window.partitionBy("symbol").orderBy(
        *(F.desc(name) for name in ("date", *history_table.newest_by))
    )
    cumulative_window = latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
    is_current = F.col("is_current")
    is_kept = F.col("is_kept")
    in_lookback = F.col("age") <= FEATURE_LOOKBACK_BARS

    def is_forward_fill_source(value: Column) -> Column:
        is_candidate = is_current & ~in_lookback & value.isNotNull()
        return is_candidate & (F.count_if(is_candidate).over(cumulative_window) == 1)

    bar = F.struct(*(name for name in history_table.columns if name != "symbol"))
    return (
        versions.withColumn(
            "is_current",
            ~F.lag("date").over(latest_first_window).eqNullSafe(F.col("date")),
        )
        .withColumn("age", F.count_if(is_current).over(cumulative_window))
        .withColumn(
            "is_kept",
            is_current & in_lookback
            | is_forward_fill_source(finite(close_column))
            | is_forward_fill_source(F.col("volume")),
        )
        .groupBy("symbol")
        .agg(
            F.collect_list(F.when(is_kept, bar)).alias("bars"),
            F.min(F.when(in_lookback, F.col("date"))).alias("since"),
            (
                F.zeroifnull(F.max("n_dropped")) + F.count_if(is_current & ~is_kept)
            ).alias("n_dropped"),
        )
    )
