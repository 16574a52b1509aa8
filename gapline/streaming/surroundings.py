"""State for the gap label stream: the bars on and adjacent to each symbol's report dates.

A label depends on the report-date bar and the bar on either side. Bars are inserted and updated but never deleted,
so a bar that is not adjacent to a report cannot become adjacent to it later. A batch therefore needs only three
bars per report, even for late data. A symbol's full history is read only when it first appears or has a new report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapline.operators.joins import select_distinct_keys
from gapline.operators.reshape import union_by_name
from gapline.schemas import DAILY_PRICES, Table
from gapline.session import materialize
from gapline.sources.store import Transaction
from gapline.sources.tables import SymbolSubset, TableSource
from gapline.streaming.tails import build_state_table


def build_report_bars_table(history_table: Table) -> Table:
    """Define the state table that holds each symbol's ``report_dates`` and the ``bars`` around them."""
    return build_state_table(history_table, "surroundings", report_dates="array<date>")


def update_report_bars(
    transaction: Transaction,
    history_table: Table,
    incoming_bars: DataFrame,
    reports: DataFrame,
    source: TableSource,
    revision: int,
) -> DataFrame:
    """Merge ``incoming_bars`` into the history and state tables, and return the current bars around ``reports``.

    ``incoming_bars`` must have one version per bar, and ``reports`` must include all reports for its symbols. Feed
    bars take precedence over those in ``source``, whose delivery columns are NULL. The update is idempotent and
    independent of batch order.
    """
    state_table = build_report_bars_table(history_table)
    report_dates = materialize(
        reports.groupBy("symbol").agg(F.collect_set("date").alias("report_dates"))
    )
    previous_state = transaction.read(
        state_table, select_distinct_keys(report_dates, "symbol")
    ).withColumnRenamed("report_dates", "covered")
    reusable_state = materialize(
        previous_state.join(report_dates, "symbol").filter(
            F.size(F.array_except("report_dates", "covered")) == 0
        )
    )
    versions = [incoming_bars, reusable_state.select("symbol", F.inline("bars"))]

    symbols_to_rebuild = select_distinct_keys(
        report_dates.join(reusable_state, "symbol", "left_anti"), "symbol"
    )
    if not symbols_to_rebuild.isEmpty():
        null_delivery_columns = dict.fromkeys(history_table.newest_by, F.lit(None))
        source_bars = (
            SymbolSubset(source, symbols_to_rebuild)
            .read(DAILY_PRICES)
            .withColumns(null_delivery_columns)
        )
        versions += [
            transaction.read(history_table, symbols_to_rebuild),
            history_table.conform(source_bars),
        ]
    # Merge after reading the history, otherwise the incoming bars would be included twice.
    transaction.merge(history_table, incoming_bars, unique=True)

    report_bars = _select_boundary_bars(
        union_by_name(versions), reports, history_table
    ).join(report_dates, "symbol")
    updated_state = materialize(report_bars.withColumn("revision", F.lit(revision)))
    transaction.merge(state_table, updated_state, unique=True)
    return updated_state.select("symbol", F.inline("bars"))


def _select_boundary_bars(
    versions: DataFrame, reports: DataFrame, history_table: Table
) -> DataFrame:
    """Collect the latest version of the first and last bar of each date segment per symbol, in one shuffle.

    Each report date forms its own segment, as does each range of dates between two reports.
    """
    is_report = F.col("is_report")
    segment_id = F.col("stretch")
    report_days = reports.select("symbol", "date", F.lit(True).alias("is_report"))
    timeline = union_by_name(
        [versions.withColumn("is_report", F.lit(False)), report_days]
    )

    date_window = Window.partitionBy("symbol").orderBy("date")
    version_window = date_window.orderBy(
        "date", *(F.desc(name) for name in ("is_report", *history_table.newest_by))
    )
    same_date_as_previous = F.lag("date").over(version_window).eqNullSafe(F.col("date"))
    follows_report = same_date_as_previous & F.lag(is_report).over(version_window)
    n_reports = F.count_if(is_report).over(
        version_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    helper_columns = {
        "is_current": ~is_report & (follows_report | ~same_date_as_previous),
        "stretch": 2 * n_reports - follows_report.cast("int"),
    }
    return (
        timeline.withColumns(helper_columns)
        .filter("is_current")
        .withColumn(
            "is_edge",
            F.lag(segment_id, 1, -1).over(date_window)
            != F.lead(segment_id, 1, -2).over(date_window),
        )
        .filter("is_edge")
        .groupBy("symbol")
        .agg(
            F.collect_list(
                F.struct(*(name for name in history_table.columns if name != "symbol"))
            ).alias("bars")
        )
    )
