"""Feature and target queries, per bar and per earnings event."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gapline.features import events, fundamentals, inputs, names
from gapline.features.bars import (
    RETURN_HORIZONS,
    recompute_affected_bar_features,
    with_bar_features,
)
from gapline.features.reports import MEASURES, with_surprises
from gapline.ingest.prices import DELIVERY_ORDER, PRICES, get_latest_deliveries
from gapline.operators.joins import select_distinct_keys
from gapline.operators.timeline import asof_join
from gapline.plans.point_in_time import publish_point_in_time_events
from gapline.schemas import DAILY_PRICES, EARNINGS_CALENDAR, PRICE_FEED
from gapline.session import scratch_folder
from gapline.sources.bucketed import BucketedTables
from gapline.sources.store import Store
from gapline.sources.tables import ParquetFolder, SymbolSubset, TableSource

_KEY_COLUMNS = ("symbol", "date")


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily bar with that day's report figures and the days since the previous earnings day."""
    return events.with_earnings_days(events.panel(ParquetFolder(spark, data_dir)))


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's previous prices and lagged 1-, 5-, 21- and 63-bar returns."""
    return _select_bar_features(
        spark,
        data_dir,
        "pre_close",
        "pre_open",
        *(f"ret_{n}d_pre" for n in RETURN_HORIZONS),
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of daily returns over the previous 21 and 63 bars."""
    return _select_bar_features(spark, data_dir, "vol_21d_pre", "vol_63d_pre")


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's lagged dollar volume, volume z-score and volume change features."""
    return _select_bar_features(
        spark, data_dir, "log_dollar_vol_21d", "vol_z_21d_pre", "vol_chg_1d_pre"
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and the average true range of the previous 14 bars."""
    return _select_bar_features(
        spark, data_dir, "true_range", "atr_14_pre", "atr_14_pct_pre"
    )


def refresh_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute price features only for bars that the feed inserts or updates, and bars that depend on them."""
    source = ParquetFolder(spark, data_dir)
    feed = source.read(PRICE_FEED).select(
        *_KEY_COLUMNS, *PRICES, "volume", *DELIVERY_ORDER
    )
    stored_prices = SymbolSubset(source, select_distinct_keys(feed, "symbol")).read(
        DAILY_PRICES
    )
    refreshed = recompute_affected_bar_features(
        inputs.bars(stored_prices), inputs.bars(get_latest_deliveries(feed))
    )
    feature_cols = (
        "pre_close",
        "ret_63d_pre",
        "vol_21d_pre",
        "vol_63d_pre",
        "vol_z_21d_pre",
        "atr_14_pct_pre",
    )
    return refreshed.select(*_KEY_COLUMNS, "is_fed", *feature_cols)


def earnings_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's EPS and revenue surprises relative to the estimates."""
    reports = inputs.reports(ParquetFolder(spark, data_dir).read(EARNINGS_CALENDAR))
    suffixes = ("surprise", "surprise_pct", "surprise_pct_slog", "mag", "pos")
    return with_surprises(reports).select(
        *_KEY_COLUMNS,
        *(f"{measure}_{suffix}" for measure in MEASURES for suffix in suffixes),
    )


def surprise_volume_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each event's surprises by the change in trading volume just before the event."""
    return _select_event_columns(
        spark, data_dir, "vol_chg_1d_pre", *names.INTERACTION_FEATURES
    )


def earnings_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, compute the days since the previous event and growth relative to one and four events earlier."""
    return _select_event_columns(
        spark, data_dir, "days_since_earn", *names.GROWTH_FEATURES
    )


def trailing_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing EPS, price-earnings ratio and earnings yield just before each event."""
    return _select_event_columns(
        spark, data_dir, "pre_close", *names.VALUATION_FEATURES
    )


def gap_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap from the previous close to the next bar's open for each event that has a previous close."""
    return _select_event_columns(
        spark, data_dir, "pre_close", "next_open", names.TARGET, "direction"
    ).dropna(subset="pre_close")


def asof_dcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valuation as of the day before each event, with its upside over the previous close."""
    valuations = fundamentals.get_dated_valuations(ParquetFolder(spark, data_dir))
    return fundamentals.with_dcf_upside(
        asof_join(_select_event_columns(spark, data_dir, "pre_close"), valuations)
    )


def asof_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and scores as of the day before each event."""
    return asof_join(
        _select_event_columns(spark, data_dir),
        fundamentals.get_dated_ratings(ParquetFolder(spark, data_dir)),
    )


def event_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its symbol's 29 undated snapshot fundamentals."""
    return fundamentals.with_snapshots(
        _select_event_columns(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and all 66 features, in model order, for each event that has a previous close."""
    return _select_event_features(ParquetFolder(spark, data_dir))


def bucketed_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same rows as ``event_features`` without a shuffle, using a copy of the tables bucketed by symbol."""
    return _select_event_features(
        BucketedTables.publish(
            spark, ParquetFolder(spark, data_dir), scratch_folder(spark)
        )
    )


def point_in_time_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price move across each actual report's release and the fundamentals that were public before it."""
    return publish_point_in_time_events(
        ParquetFolder(spark, data_dir), Store.scratch(spark)
    )


def latest_fundamentals(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Return each symbol's latest valuation and rating as of ``cutoff``."""
    return fundamentals.get_fundamentals_as_of(ParquetFolder(spark, data_dir), cutoff)


def _select_bar_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return with_bar_features(
        inputs.bars(ParquetFolder(spark, data_dir).read(DAILY_PRICES))
    ).select(*_KEY_COLUMNS, *columns)


def _select_event_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return events.build_earnings_events(ParquetFolder(spark, data_dir)).select(
        *_KEY_COLUMNS, *columns
    )


def _select_event_features(source: TableSource) -> DataFrame:
    return events.build_event_features(source).select(
        *_KEY_COLUMNS, "pre_close", "open", "close", *names.FEATURES
    )
