"""Earnings report features: surprise, growth and pre-report valuation.

Input rows must have the columns ``eps``, ``eps_est``, ``rev`` and ``rev_est``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.config import FeatureConfig
from gapline.functions.numeric import (
    clip,
    non_negligible,
    positive_flag,
    relative_change,
    signed_log1p,
)
from gapline.operators.timeline import lag_non_null

MEASURES = ("eps", "rev")

# The four previous events, most recent first. The last one is the year-over-year baseline.
EARLIER_EVENTS = ("earlier_1", "earlier_2", "earlier_3", "earlier_4")

# Round trailing EPS so that offsetting values sum to exactly zero instead of producing a huge P/E ratio.
_TRAILING_EPS_DECIMALS = 9


def is_event() -> Column:
    """Return whether a row has an actual EPS. A report with only estimates is not an event."""
    return F.col("eps").isNotNull()


def with_surprises(df: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Add the magnitude and sign of the EPS and revenue surprises. Near-zero estimates become NULL."""
    columns = {}
    for measure in MEASURES:
        actual = F.col(measure)
        estimate = F.col(f"{measure}_est")
        columns[f"{measure}_est"] = non_negligible(estimate)
        columns[f"{measure}_surprise"] = actual - non_negligible(estimate)
        columns[f"{measure}_surprise_pct"] = relative_change(
            actual, estimate, config.surprise_clip
        )
    transforms = {"surprise_pct_slog": signed_log1p, "mag": F.abs, "pos": positive_flag}
    return df.withColumns(columns).withColumns(
        {
            f"{measure}_{suffix}": transform(F.col(f"{measure}_surprise_pct"))
            for measure in MEASURES
            for suffix, transform in transforms.items()
        }
    )


def with_earlier_events(
    df: DataFrame, partition_cols: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add the ``EARLIER_EVENTS`` as structs of date, eps and rev. The lags skip non-event rows."""
    with_event = df.withColumn(
        "_event", F.when(is_event(), F.struct("date", *MEASURES))
    )
    lagged_cols = {
        name: lag_non_null("_event", offset, partition_cols, ["date"])
        for offset, name in enumerate(EARLIER_EVENTS, 1)
    }
    return with_event.withColumns(lagged_cols).drop("_event")


def mask_events_before(df: DataFrame, start_date: Column) -> DataFrame:
    """Set the ``EARLIER_EVENTS`` dated before ``start_date`` to NULL."""
    return df.withColumns(
        {
            name: F.when(F.col(f"{name}.date") >= start_date, F.col(name))
            for name in EARLIER_EVENTS
        }
    )


def with_report_features(
    df: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Add all features that depend on report figures. ``df`` must have bar features and ``EARLIER_EVENTS``.

    This step is row-wise, so what-if overrides can be applied just before it. Non-event rows get NULL
    for the growth features, the valuation features and ``days_since_earn``.
    """
    df = with_surprises(
        df.withColumns(
            {name: F.when(is_event(), F.col(name)) for name in EARLIER_EVENTS}
        ),
        config,
    )

    previous = F.col(EARLIER_EVENTS[0])
    year_ago = F.col(EARLIER_EVENTS[-1])
    columns = {
        "days_since_earn": F.datediff("date", previous["date"]),
        "eps_ttm": F.round(
            sum(F.col(f"{name}.eps") for name in reversed(EARLIER_EVENTS)),
            _TRAILING_EPS_DECIMALS,
        ),
    }
    for measure in MEASURES:
        actual = F.col(measure)
        surprise = F.col(f"{measure}_surprise_pct")
        columns[f"{measure}_qoq"] = relative_change(
            actual, previous[measure], config.surprise_clip
        )
        columns[f"{measure}_yoy"] = relative_change(
            actual, year_ago[measure], config.surprise_clip
        )
        columns[f"{measure}_x_volchg"] = clip(
            surprise * F.col("vol_chg_1d_pre"), config.interaction_clip
        )
    return _with_valuation(df.withColumns(columns)).drop(*EARLIER_EVENTS)


def _with_valuation(df: DataFrame) -> DataFrame:
    price = F.col("pre_close")
    earnings = F.col("eps_ttm")
    price_to_earnings = F.when(
        (price > 0) & (earnings > 0), F.try_divide(price, earnings)
    )
    return df.withColumns(
        {
            "eps_ttm_pos": positive_flag(earnings),
            "pe_pre": price_to_earnings,
            "log_pe_pre": F.log(price_to_earnings),
            "earnings_yield_pre": F.when(price > 0, F.try_divide(earnings, price)),
        }
    )
