"""Build a point-in-time research table of earnings release gaps and fundamentals, free of look-ahead bias.

The training events use the close of the day before a report and current fundamentals. Here the release session
determines the last close before the release, and each fundamental is the latest version published by that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.config import FeatureConfig
from gapline.features import inputs
from gapline.features.names import SNAPSHOT_FEATURES
from gapline.features.reports import is_event
from gapline.functions.numeric import clipped_return, finite
from gapline.operators.timeline import (
    asof_join,
    lead_non_null,
    lag_non_null,
    same_day_join,
)
from gapline.schemas import (
    DAILY_PRICES,
    EARNINGS_CALENDAR,
    KEY_METRICS_TTM_HISTORY,
    RATIOS_TTM_HISTORY,
    REPORT_TIMES,
    SCORES_HISTORY,
    Table,
)
from gapline.sources.store import Store
from gapline.sources.tables import TableSource

BEFORE_OPEN = "bmo"
AFTER_CLOSE = "amc"
UNKNOWN_SESSION = "unknown"

# History tables, keyed by the output column that holds the publication date of the joined version.
_HISTORIES = {
    "scores_date": SCORES_HISTORY,
    "key_metrics_date": KEY_METRICS_TTM_HISTORY,
    "ratios_date": RATIOS_TTM_HISTORY,
}

POINT_IN_TIME_EVENTS = Table(
    name="point_in_time_events",
    key=("symbol", "report_date"),
    columns={
        "symbol": "string",
        "report_date": "date",
        "session": "string",
        **dict.fromkeys(("cutoff_date", "reaction_date"), "date"),
        **dict.fromkeys(("pre_close", "next_open", "release_gap"), "double"),
        **dict.fromkeys(_HISTORIES, "date"),
        **dict.fromkeys(SNAPSHOT_FEATURES, "double"),
    },
)


def publish_point_in_time_events(
    source: TableSource, target: Store, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Write ``POINT_IN_TIME_EVENTS``, one row per report with an actual EPS, and return the written table."""
    events = with_published_fundamentals(get_earnings_releases(source, config), source)
    target.replace(
        {POINT_IN_TIME_EVENTS: events.withColumnRenamed("date", "report_date")}
    )
    return target.read(POINT_IN_TIME_EVENTS)


def get_earnings_releases(
    source: TableSource, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return each actual report with its ``session``, the last close before its release and the first open after it.

    The same-day bar supplies the close for an after-close release, the open for a before-open release, and neither
    if the session is unknown. A report with no same-day bar uses the nearest bar on each side, however distant.
    """
    normalized_session = F.lower(F.trim("session"))
    report_times = source.read(REPORT_TIMES).withColumnRenamed("report_date", "date")
    actuals = (
        inputs.reports(source.read(EARNINGS_CALENDAR))
        .filter(is_event())
        .select("symbol", "date")
    )
    reports = same_day_join(actuals, report_times).withColumn(
        "session",
        F.when(
            normalized_session.isin(BEFORE_OPEN, AFTER_CLOSE), normalized_session
        ).otherwise(UNKNOWN_SESSION),
    )
    prices = inputs.bars(source.read(DAILY_PRICES), config.close_column)
    bars = prices.select(
        "symbol", "date", F.struct("date", "open", "close").alias("bar")
    )

    # Bars have a NULL session, so they sort before a report on the same day.
    window_keys = (["symbol"], ["date", "session"])
    adjacent_bars = {
        "last": lag_non_null("bar", 1, *window_keys),
        "second_last": lag_non_null("bar", 2, *window_keys),
        "next": lead_non_null("bar", 1, *window_keys),
    }
    reports_with_bars = (
        bars.unionByName(reports, allowMissingColumns=True)
        .withColumns(adjacent_bars)
        .dropna(subset="session")
    )

    session = F.col("session")
    last_bar = F.col("last")
    has_same_day_bar = F.col("last.date") == F.col("date")
    cutoff_bar = F.when(
        has_same_day_bar & (session != AFTER_CLOSE), F.col("second_last")
    ).otherwise(last_bar)
    reaction_bar = F.when(
        has_same_day_bar & (session == BEFORE_OPEN), last_bar
    ).otherwise(F.col("next"))
    return reports_with_bars.select(
        "symbol",
        "date",
        "session",
        cutoff_bar["date"].alias("cutoff_date"),
        reaction_bar["date"].alias("reaction_date"),
        cutoff_bar["close"].alias("pre_close"),
        reaction_bar["open"].alias("next_open"),
        clipped_return(
            reaction_bar["open"], cutoff_bar["close"], config.target_clip
        ).alias("release_gap"),
    )


def with_published_fundamentals(events: DataFrame, source: TableSource) -> DataFrame:
    """As-of join each history table, adding the entire latest row published by ``cutoff_date`` and its date."""

    def read_versions(table: Table, date_column: str) -> DataFrame:
        value_columns = (
            finite(name).alias(name) for name in table.columns if name not in table.key
        )
        return source.read(table).select(
            "symbol", F.col("published_on").alias(date_column), *value_columns
        )

    history_dfs = {
        date_column: read_versions(table, date_column)
        for date_column, table in _HISTORIES.items()
    }
    return asof_join(events, history_dfs, on="cutoff_date", inclusive=True)
