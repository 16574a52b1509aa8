"""Feature inputs: stored tables projected to the required columns, with canonical names and no NaN.

This is the only place where NaN and infinities are converted to NULL. All downstream code relies on it,
because Spark would otherwise treat NaN as larger than any other number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.features.names import KEY_METRIC_FEATURES, RATIO_FEATURES, SCORE_FEATURES
from gapline.functions.numeric import finite
from gapline.schemas import KEY_METRICS_TTM, RATIOS_TTM, SCORES, Table

# Maps each report figure's canonical name to its earnings_calendar column.
REPORT_FIGURES = {
    "eps": "eps_actual",
    "eps_est": "eps_estimated",
    "rev": "revenue_actual",
    "rev_est": "revenue_estimated",
}

# Maps each undated table to the features it supplies. Same-named columns in the other tables are ignored.
SNAPSHOTS = {
    SCORES: SCORE_FEATURES,
    KEY_METRICS_TTM: KEY_METRIC_FEATURES,
    RATIOS_TTM: RATIO_FEATURES,
}


def _finite_columns(**source_cols: str) -> list[Column]:
    return [finite(source_col).alias(name) for name, source_col in source_cols.items()]


def bars(daily_prices: DataFrame, close_column: str = "close") -> DataFrame:
    """Select ``symbol, date, open, high, low, close, volume``."""
    prices = _finite_columns(open="open", high="high", low="low", close=close_column)
    return daily_prices.select("symbol", "date", *prices, "volume")


def reports(earnings_calendar: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``symbol, date, eps, eps_est, rev, rev_est``, passing ``extra_cols`` through unchanged."""
    return earnings_calendar.select(
        "symbol",
        F.col("report_date").alias("date"),
        *_finite_columns(**REPORT_FIGURES),
        *extra_cols,
    )


def select_valuations(dcf: DataFrame) -> DataFrame:
    """Select ``symbol, dcf_date, dcf_value, dcf_stock_price, loaded_at``."""
    values = _finite_columns(dcf_value="dcf", dcf_stock_price="stock_price")
    return dcf.select("symbol", F.col("date").alias("dcf_date"), *values, "loaded_at")


def ratings(stored_ratings: DataFrame) -> DataFrame:
    """Return the ratings with ``date`` renamed to ``ratings_date``."""
    return stored_ratings.withColumnRenamed("date", "ratings_date")


def select_snapshot_features(df: DataFrame, table: Table) -> DataFrame:
    """Select ``symbol`` and the features supplied by the undated ``table``, as doubles."""
    return df.select(
        "symbol", *_finite_columns(**{name: name for name in SNAPSHOTS[table]})
    )
