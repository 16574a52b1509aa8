"""Earnings events: reports with an actual EPS that fall on one of the symbol's trading days.

Step order matters. Window functions over bars must run before the panel is filtered to events,
and lags over events must run before incomplete events are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapline.config import FeatureConfig
from gapline.features import inputs
from gapline.features.bars import (
    with_bar_features,
    with_lagged_features,
    with_volatility,
)
from gapline.features.fundamentals import with_dcf_upside, with_fundamentals
from gapline.features.names import DIRECTION, TARGET
from gapline.features.reports import (
    EARLIER_EVENTS,
    is_event,
    with_earlier_events,
    with_report_features,
    with_surprises,
)
from gapline.functions.numeric import clipped_return
from gapline.operators.timeline import same_day_join
from gapline.schemas import DAILY_PRICES, EARNINGS_CALENDAR
from gapline.sources.tables import TableSource

# Columns that must be non-NULL for an event to be used in training.
REQUIRED_FOR_TRAINING = ("eps_surprise_pct", "rev_surprise_pct", "vol_21d_pre", TARGET)


def panel(source: TableSource, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Join every bar to that day's report figures. Reports on dates without a bar are dropped."""
    bars = inputs.bars(source.read(DAILY_PRICES), config.close_column)
    return same_day_join(bars, inputs.reports(source.read(EARNINGS_CALENDAR)))


def with_earnings_days(days: DataFrame) -> DataFrame:
    """Flag a panel's events as ``is_earnings_day`` and add the days since the previous event."""
    days_since_previous = F.when(
        is_event(), F.datediff("date", f"{EARLIER_EVENTS[0]}.date")
    )
    flagged = with_earlier_events(days).withColumns(
        {"is_earnings_day": is_event(), "days_since_earn": days_since_previous}
    )
    return flagged.drop(*EARLIER_EVENTS)


def with_gap(bars: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Add the target (the gap from the previous close to the next bar's open) and its ``direction``."""
    date_window = Window.partitionBy("symbol").orderBy("date")
    adjacent_bar_cols = {
        "pre_date": F.lag("date").over(date_window),
        "pre_close": F.lag("close").over(date_window),
        "next_open": F.lead("open").over(date_window),
    }
    return (
        bars.withColumns(adjacent_bar_cols)
        .withColumn(
            TARGET,
            clipped_return(F.col("next_open"), F.col("pre_close"), config.target_clip),
        )
        .withColumn(DIRECTION, (F.col(TARGET) > 0).cast("int"))
    )


def build_earnings_events(
    source: TableSource, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return all stored events with the target and the features that need no rolling windows or fundamentals."""
    events = with_lagged_features(
        with_gap(panel(source, config), config), config
    ).filter(is_event())
    return with_report_features(with_earlier_events(events), config)


def build_panel_events(
    days: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return a panel's events with the target and all features derived from prices and reports."""
    events = with_bar_features(with_gap(days, config), config, at="eps")
    return with_report_features(with_earlier_events(events), config)


def build_event_features(
    source: TableSource, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Build the target and all 66 features for events that have a previous close. Bars are shuffled once."""
    events = build_panel_events(panel(source, config), config).filter(
        F.col("pre_close").isNotNull()
    )
    return with_dcf_upside(with_fundamentals(events, source))


def with_required_values(
    days: DataFrame, config: FeatureConfig = FeatureConfig(), at: str = "eps"
) -> DataFrame:
    """Return the panel rows where ``at`` is not NULL, with the ``REQUIRED_FOR_TRAINING`` columns added."""
    return with_surprises(with_volatility(with_gap(days, config), at), config)


def filter_complete_cases(events: DataFrame) -> DataFrame:
    """Drop events with a missing value in any ``REQUIRED_FOR_TRAINING`` column."""
    return events.dropna(subset=list(REQUIRED_FOR_TRAINING))
