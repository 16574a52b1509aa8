"""Metrics, model selection and the long-or-flat strategy, mostly for the untrained baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.evaluation import metrics, strategy
from gapline.evaluation.baselines import (
    BASELINES,
    baseline_probability,
    score_with_baselines,
)
from gapline.ml.linear import fit_logistic
from gapline.ml.split import FORWARD, TRAIN, VALIDATION, only
from gapline.ml.training_set import TrainingSet
from gapline.plans.train import split_cases, split_events
from gapline.sources.tables import ParquetFolder


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, F1 and exact AUC for each baseline and split."""
    return metrics.compute_direction_metrics(
        _baseline_predictions(spark, data_dir)
    ).drop("n_events")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error, R-squared and correlation for each baseline and split."""
    return metrics.compute_gap_metrics(_baseline_predictions(spark, data_dir))


def select_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baselines per task on the validation split and return their scores on all splits."""
    predictions = _baseline_predictions(spark, data_dir)
    return metrics.rank_models(
        metrics.combine_task_metrics(predictions, predictions), BASELINES
    )


def strategy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EPS baseline's positions and returns after costs per validation event and threshold."""
    positions = strategy.compute_positions(
        _validation_signals(spark, data_dir)
    ).withColumnRenamed("prob_up", "p")
    return positions.select(
        _threshold_pct(), "symbol", "date", "p", "pos", "traded", "gross", "net"
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EPS baseline's compounded daily returns per threshold on the validation split."""
    curve = strategy.with_equity(
        strategy.compute_daily_returns(_validation_signals(spark, data_dir))
    )
    return curve.select(
        _threshold_pct(), "date", "n_events", "n_long", "daily_return", "equity"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EPS baseline's return statistics per threshold on the validation split."""
    sweep = strategy.sweep_thresholds(_validation_signals(spark, data_dir))
    return sweep.select(
        _threshold_pct(),
        "n_days",
        "daily_mean",
        "daily_vol",
        "sharpe",
        "tot_ret",
        "is_best",
    )


def forward_strategy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the logistic model's best validation threshold is still profitable on the forward split."""
    events = split_events(ParquetFolder(spark, data_dir))
    train = TrainingSet.build(only(events, TRAIN))
    predictions = fit_logistic(train).predict(
        train.preprocessing.with_vector(only(events, VALIDATION, FORWARD)), "prob_up"
    )
    sweep = strategy.sweep_thresholds(predictions).withColumnRenamed(
        "is_best", "is_chosen"
    )
    return sweep.select(
        "split",
        _threshold_pct(),
        "n_events",
        "n_days",
        "n_long",
        "sharpe",
        "tot_ret",
        "is_chosen",
    )


def _baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_with_baselines(split_cases(ParquetFolder(spark, data_dir)))


def _validation_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    validation_events = only(split_cases(ParquetFolder(spark, data_dir)), VALIDATION)
    return validation_events.withColumn("prob_up", baseline_probability("eps"))


def _threshold_pct() -> Column:
    return F.round(F.col("threshold") * 100).cast("int").alias("threshold_pct")
