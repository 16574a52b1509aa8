"""Queries that fit individual models and run model selection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.evaluation.calibration import calibrate_on_validation
from gapline.features.events import build_event_features
from gapline.features.names import DIRECTION, TARGET
from gapline.ml.boosting import fit_boosted_direction, fit_boosted_gap, gap_loss_trace
from gapline.ml.bundle import ModelBundle
from gapline.ml.forests import fit_forest_direction, fit_forest_gap
from gapline.ml.linear import fit_logistic, fit_ridge
from gapline.ml.predictor import Predictor
from gapline.ml.split import TRAIN, only
from gapline.ml.training_set import TrainingSet
from gapline.plans.tracking import track_arrivals
from gapline.plans.train import (
    ablate_feature_groups,
    fit_linear_bundle,
    split_events,
    train_and_save,
    evaluate_walk_forward,
)
from gapline.plans.training_table import TRAINING_EVENTS
from gapline.plans.tuning import tune_and_save
from gapline.schemas import API_RESPONSES, PRICE_FEED, STORED_TABLES
from gapline.session import materialize, scratch_folder
from gapline.sources.store import Store
from gapline.sources.tables import ParquetFolder


def logistic_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's probability of an upward gap with class-balanced logistic regression."""
    return _fit_and_predict(spark, data_dir, fit_logistic, DIRECTION, "prob_up")


def boosted_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's probability of an upward gap with gradient-boosted trees."""
    return _fit_and_predict(
        spark, data_dir, fit_boosted_direction, DIRECTION, "prob_up"
    )


def forest_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's probability of an upward gap with a class-balanced random forest."""
    return _fit_and_predict(spark, data_dir, fit_forest_direction, DIRECTION, "prob_up")


def ridge_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's gap with ridge regression."""
    return _fit_and_predict(spark, data_dir, fit_ridge, TARGET, "expected_ret")


def boosted_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's gap with gradient-boosted trees."""
    return _fit_and_predict(spark, data_dir, fit_boosted_gap, TARGET, "expected_ret")


def forest_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's gap with a random forest."""
    return _fit_and_predict(spark, data_dir, fit_forest_gap, TARGET, "expected_ret")


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted gap model's losses for each round up to early stopping."""
    return gap_loss_trace(
        TrainingSet.build(only(split_events(ParquetFolder(spark, data_dir)), TRAIN))
    )


def train_gap_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all six models, save the best classifier and regressor, and return metrics per model and split."""
    return train_and_save(ParquetFolder(spark, data_dir), scratch_folder(spark)).metrics


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's predictions from a model bundle before and after a save/load round trip."""
    events = split_events(ParquetFolder(spark, data_dir))
    model_folder = scratch_folder(spark)
    fitted_bundle = fit_linear_bundle(events)
    fitted_bundle.save(spark, model_folder)
    loaded_bundle = ModelBundle.load(spark, model_folder)
    return loaded_bundle.score(fitted_bundle.score(events), prefix="loaded_").select(
        "symbol",
        "date",
        F.lit(loaded_bundle.target_col).alias("target_col"),
        F.lit(len(loaded_bundle.preprocessing.features)).alias("n_features"),
        "prob_up",
        "expected_ret",
        "loaded_prob_up",
        "loaded_expected_ret",
    )


def walk_forward_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's error for a ridge model fitted on all earlier years."""
    return evaluate_walk_forward(split_events(ParquetFolder(spark, data_dir)))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the linear models' metrics change on each split when one feature group is removed."""
    return ablate_feature_groups(split_events(ParquetFolder(spark, data_dir)))


def tune_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge pipeline's errors for each clamping and penalty setting, and for the reloaded best pipeline."""
    report = tune_and_save(
        split_events(ParquetFolder(spark, data_dir)), scratch_folder(spark)
    )
    return report.withColumn("alpha", F.col("alpha").cast("int"))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's probabilities calibrated on the validation split, with Brier scores per split."""
    return calibrate_on_validation(logistic_direction_model(spark, data_dir))


def track_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the events added by the feed and new reports, using linear models saved before that data arrived."""
    source = ParquetFolder(spark, data_dir)
    model_folder = scratch_folder(spark)
    event_features = materialize(build_event_features(source))
    fit_linear_bundle(split_events(source, featured=event_features)).save(
        spark, model_folder
    )
    store = Store.scratch(spark).adopt(source, STORED_TABLES)
    store.replace({TRAINING_EVENTS: event_features})
    return track_arrivals(
        store, source.read(PRICE_FEED), source.read(API_RESPONSES), model_folder
    )


def _fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    fit: Callable[[TrainingSet], Predictor],
    label_col: str,
    output_col: str,
) -> DataFrame:
    events = split_events(ParquetFolder(spark, data_dir))
    train = TrainingSet.build(only(events, TRAIN))
    predictions = fit(train).predict(
        train.preprocessing.with_vector(events), output_col
    )
    return predictions.select("symbol", "date", "split", label_col, output_col)
