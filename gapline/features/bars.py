"""Price and volume features that are known before each daily bar.

Lookbacks are measured in bars, not days. All steps share the same partitioning and ordering, so the
features need one shuffle and one sort, and Catalyst prunes those that a caller does not select.
``partition_cols`` lists the columns that identify one price history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.config import FeatureConfig
from gapline.functions.numeric import clipped_return, safe_div, simple_return
from gapline.operators.rolling import (
    TrailingStatistic,
    compute_trailing_stats_at,
    with_trailing_stats,
)
from gapline.operators.timeline import overlay_updates

RETURN_HORIZONS = (1, 5, 21, 63)

# Lookback in bars for all features and for the volume change alone. Forward-filling NULLs can extend it.
FEATURE_LOOKBACK_BARS = max(RETURN_HORIZONS) + 1
VOLUME_LOOKBACK_BARS = 2

_BY_SYMBOL = ("symbol",)

_VOLATILITY = {
    "vol_21d_pre": TrailingStatistic("stddev", "bar_return", length=21, at_least=10)
}
_ROLLING = {
    **_VOLATILITY,
    "vol_63d_pre": TrailingStatistic("stddev", "bar_return", length=63, at_least=20),
    "traded_value_mean": TrailingStatistic(
        "mean", "traded_value", length=21, at_least=10
    ),
    "volume_mean": TrailingStatistic("mean", "volume", length=21, at_least=10),
    "volume_spread": TrailingStatistic("stddev", "volume", length=21, at_least=10),
    "atr_14_pre": TrailingStatistic("mean", "true_range", length=14, at_least=10),
}


def with_lagged_features(
    bars: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    partition_cols: Sequence[str] = _BY_SYMBOL,
) -> DataFrame:
    """Add the features that need no rolling window: previous prices, returns, volume change and true range.

    Returns and the volume change forward-fill missing values; ``pre_close`` does not.
    """
    date_window = Window.partitionBy(*partition_cols).orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    lagged_cols = {
        f"pre_{name}": F.lag(name).over(date_window)
        for name in ("close", "open", "volume")
    }
    filled_cols = {
        f"_known_{name}": F.last(name, ignorenulls=True).over(preceding_window)
        for name in ("close", "volume")
    }

    high, low, pre_close, close, volume = map(
        F.col, ("high", "low", "pre_close", *filled_cols)
    )
    derived_cols = {
        **{
            f"ret_{n}d_pre": simple_return(close, F.lag(close, n).over(date_window))
            for n in RETURN_HORIZONS
        },
        "vol_chg_1d_pre": clipped_return(
            volume, F.lag(volume).over(date_window), config.volume_change_clip
        ),
        "true_range": F.greatest(
            F.abs(high - low), F.abs(high - pre_close), F.abs(low - pre_close)
        ),
        "bar_return": simple_return(F.coalesce("close", close), close),
        "traded_value": F.col("close") * F.col("volume"),
    }
    return (
        bars.withColumns(lagged_cols | filled_cols)
        .withColumns(derived_cols)
        .drop(*filled_cols)
    )


def with_bar_features(
    bars: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    partition_cols: Sequence[str] = _BY_SYMBOL,
    at: str | None = None,
) -> DataFrame:
    """Add the lagged features, volatility, volume features and the average true range.

    If ``at`` names a sparse column, only the bars where it is not NULL are computed and returned.
    """
    bars = with_lagged_features(bars, config, partition_cols)
    stats = (
        with_trailing_stats(bars, _ROLLING, partition_cols)
        if at is None
        else compute_trailing_stats_at(bars, at, _ROLLING, partition_cols)
    )
    return _with_rolling_ratios(stats)


def with_volatility(bars: DataFrame, at: str) -> DataFrame:
    """Like ``with_bar_features``, but with ``vol_21d_pre`` as the only rolling feature."""
    return compute_trailing_stats_at(
        with_lagged_features(bars), at, _VOLATILITY, _BY_SYMBOL
    )


def recompute_affected_bar_features(
    existing: DataFrame, updates: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Recompute features for only the bars affected by ``updates``, flagging new or corrected bars as ``is_fed``.

    An update affects the next ``FEATURE_LOOKBACK_BARS`` bars, counted from the end of any run of missing
    closes that it forward-fills. The rolling windows process only those bars and their lookback rows.
    """
    date_window = Window.partitionBy(*_BY_SYMBOL).orderBy("date")
    date, is_update = F.col("date"), F.col("is_fed")

    def last_date_where(condition: Column) -> Column:
        return F.max(F.when(condition, date)).over(
            date_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    last_dates = {
        "_last_fed": last_date_where(is_update),
        "_last_fresh": last_date_where(is_update | F.col("close").isNotNull()),
    }
    last_affected = last_date_where(F.col("_last_fed") == F.col("_last_fresh"))
    flags = {
        "_changed": F.coalesce(
            last_affected >= F.lag(date, FEATURE_LOOKBACK_BARS).over(date_window),
            F.isnotnull("_last_fed"),
        ),
        "_lead_in": ~F.lead("_last_fed", FEATURE_LOOKBACK_BARS)
        .over(date_window)
        .eqNullSafe(F.col("_last_fed")),
        "_near_end": F.lead(date, FEATURE_LOOKBACK_BARS).over(date_window).isNull(),
    }
    merged = overlay_updates(existing, updates, flag="is_fed").withColumns(last_dates)
    required_bars = (
        with_lagged_features(merged, config)
        .withColumns(flags)
        .filter("_changed OR _lead_in OR _near_end")
    )
    return (
        _with_rolling_ratios(with_trailing_stats(required_bars, _ROLLING, _BY_SYMBOL))
        .filter("_changed")
        .drop(*last_dates, *flags)
    )


def _with_rolling_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "log_dollar_vol_21d": F.log1p("traded_value_mean"),
            "vol_z_21d_pre": safe_div(
                F.col("pre_volume") - F.col("volume_mean"), F.col("volume_spread")
            ),
            "atr_14_pct_pre": safe_div(F.col("atr_14_pre"), F.col("pre_close")),
        }
    )
