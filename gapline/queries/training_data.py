"""Training data queries: dataset splits, feature screening, preprocessing and drift."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from gapline.config import PreprocessConfig
from gapline.evaluation.drift import compute_quarterly_drift
from gapline.evaluation.metrics import describe_splits
from gapline.evaluation.screening import compute_approx_auc, compute_target_correlations
from gapline.features.names import FEATURES, TARGET
from gapline.ml.preprocess import Preprocessing, feature_statistics
from gapline.ml.split import TRAIN, only
from gapline.ml.stages import INPUTS, explode_vector, preprocessing_stages
from gapline.operators.correlation import pairwise_correlations
from gapline.plans.train import split_cases, split_events
from gapline.plans.tuning import load_pipeline, save_pipeline
from gapline.session import scratch_folder
from gapline.sources.tables import ParquetFolder


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete events by date into train, validation ('bt') and forward ('fw') sets."""
    return split_cases(ParquetFolder(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, date range and target balance of the three splits."""
    return describe_splits(time_split(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with the gap on the training set."""
    return compute_target_correlations(_load_train_events(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and the gap on the training set to find redundant features."""
    return pairwise_correlations(
        _load_train_events(spark, data_dir), [*FEATURES, TARGET]
    )


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's univariate AUC for predicting upward gaps in a single pass."""
    return compute_approx_auc(_load_train_events(spark, data_dir))


def preprocess_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact winsorization bounds, median and missing-value flag on the training set."""
    return feature_statistics(
        _load_train_events(spark, data_dir), FEATURES, PreprocessConfig()
    )


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's winsorization bounds and median from single-pass sketches of the training set."""
    stats = feature_statistics(
        _load_train_events(spark, data_dir),
        FEATURES,
        PreprocessConfig(exact_quantiles=False),
    )
    return stats.select("feature", "n_present", "lo", "median", "hi")


def preprocessed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return winsorized, imputed features and missing-value flags, one row per complete event and input."""
    events = split_events(ParquetFolder(spark, data_dir))
    model_inputs = Preprocessing.fit(only(events, TRAIN)).to_inputs(
        events, "symbol", "date", "split"
    )
    return model_inputs.select("symbol", "date", "input_name", "split", "value")


def pipeline_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce ``preprocessed_features`` with an MLlib pipeline that is fitted, saved and reloaded."""
    events = split_events(ParquetFolder(spark, data_dir))
    folder = scratch_folder(spark)
    save_pipeline(
        spark,
        Pipeline(stages=preprocessing_stages(FEATURES)).fit(only(events, TRAIN)),
        folder,
    )
    model_inputs = explode_vector(
        load_pipeline(spark, folder).transform(events),
        INPUTS,
        "symbol",
        "date",
        "split",
    )
    return model_inputs.select("symbol", "date", "input_name", "split", "value")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift from the training set for every quarter after training."""
    return compute_quarterly_drift(split_events(ParquetFolder(spark, data_dir)))


def _load_train_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return only(split_events(ParquetFolder(spark, data_dir)), TRAIN)
