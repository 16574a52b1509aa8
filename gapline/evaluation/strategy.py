"""Backtest of a long/flat strategy on predicted probabilities, used as a classifier diagnostic.

The returns are not tradable: the gap is measured from the close before the report, while the signal
uses the reported figures. All thresholds and splits are evaluated in a single query plan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapline.config import StrategyConfig
from gapline.features.names import TARGET
from gapline.ml.split import VALIDATION

_PORTFOLIO_KEY = ("split", "threshold")
_VOLATILITY_FLOOR = 1e-12

# Decimal sums are order-independent, so thresholds with the same positions get identical returns.
_EXACT_DECIMAL_TYPE = "decimal(28,20)"


def compute_positions(
    predictions: DataFrame, config: StrategyConfig = StrategyConfig()
) -> DataFrame:
    """Compute the position per event and ``threshold``: long when ``prob_up >= threshold``, else flat.

    Each symbol starts each split flat and incurs the transaction cost whenever its position changes
    from the previous event, so exits cost as much as entries.
    """
    thresholds = F.explode(F.lit(list(config.thresholds)).cast("array<double>"))
    date_window = Window.partitionBy("symbol", *_PORTFOLIO_KEY).orderBy("date")
    gross = F.when(F.col("pos") == 1, F.col(TARGET)).otherwise(0.0)
    return (
        predictions.select(
            "symbol", "date", "split", TARGET, "prob_up", thresholds.alias("threshold")
        )
        .withColumn("pos", (F.col("prob_up") >= F.col("threshold")).cast("int"))
        .withColumn("traded", F.col("pos") != F.lag("pos", default=0).over(date_window))
        .withColumns(
            {
                "gross": gross,
                "net": gross - F.col("traded").cast("int") * (config.cost_bps / 10_000),
            }
        )
    )


def compute_daily_returns(
    predictions: DataFrame, config: StrategyConfig = StrategyConfig()
) -> DataFrame:
    """Compute the mean net return per split, threshold and event date, including flat positions."""
    mean_net = F.sum(F.col("net").cast(_EXACT_DECIMAL_TYPE)).cast("double") / F.count(
        "*"
    )
    grouped = compute_positions(predictions, config).groupBy(*_PORTFOLIO_KEY, "date")
    return grouped.agg(
        F.count("*").alias("n_events"),
        F.sum("pos").alias("n_long"),
        mean_net.alias("daily_return"),
    )


def with_equity(daily_returns: DataFrame) -> DataFrame:
    """Compound daily returns into equity curves starting at 1, with one row per date regardless of event count."""
    cumulative_window = (
        Window.partitionBy(*_PORTFOLIO_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_returns.withColumn(
        "equity", F.product(1 + F.col("daily_return")).over(cumulative_window)
    )


def sweep_thresholds(
    predictions: DataFrame, config: StrategyConfig = StrategyConfig()
) -> DataFrame:
    """Compute performance statistics per split and threshold.

    ``is_best`` marks, in every split, the threshold with the highest Sharpe ratio on the validation
    split. Ties go to the lowest threshold.
    """
    mean = F.avg("daily_return")
    volatility = F.stddev_samp("daily_return")
    statistics = (
        with_equity(compute_daily_returns(predictions, config))
        .groupBy(*_PORTFOLIO_KEY)
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count("*").alias("n_days"),
            F.sum("n_long").alias("n_long"),
            mean.alias("daily_mean"),
            volatility.alias("daily_vol"),
            (
                mean
                / (volatility + _VOLATILITY_FLOOR)
                * math.sqrt(config.periods_per_year)
            ).alias("sharpe"),
            (F.max_by("equity", "date") - 1).alias("tot_ret"),
        )
    )
    # Only one row per split and threshold remains, so an unpartitioned window is safe.
    rank_window = Window.orderBy(
        F.col("split") != VALIDATION, F.desc_nulls_last("sharpe"), "threshold"
    )
    return statistics.withColumn(
        "is_best", F.col("threshold") == F.first("threshold").over(rank_window)
    )
