"""Joint tuning of outlier clamping and the ridge penalty, using ``pyspark.ml`` pipelines over the raw features."""

from __future__ import annotations

import uuid
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gapline.config import Config
from gapline.features.names import TARGET
from gapline.ml.linear import Ridge
from gapline.ml.preprocess import FEATURES_COL, feature_names
from gapline.ml.split import TRAIN, VALIDATION, only
from gapline.ml.stages import (
    CLAMPED,
    INPUTS,
    PLAUSIBLE,
    preprocessing_stages,
    get_vector_feature_names,
)
from gapline.operators.reshape import create_small_dataframe
from gapline.session import materialize, run_concurrently
from gapline.sources.files import Manifests

PREDICTION_COL = "expected_ret"

# A value counts as clamped if it changed by more than this tolerance, relative to max(abs(value), 1).
_MOVE_TOLERANCE = 1e-9

_REPORT_SCHEMA = (
    "clamp_pct int, alpha double, split string, n_events bigint, n_inputs int, n_clamped bigint, mae double,"
    " is_best boolean, loaded_mae double"
)


class TuningCandidate(NamedTuple):
    """A hyperparameter combination: the percentage of each tail to clamp and the ridge penalty."""

    clamp_pct: int
    alpha: float


def tune_and_save(
    events: DataFrame, model_folder: str, config: Config = Config()
) -> DataFrame:
    """Grid search ``config.tuning``, fitting on the training split, and save the best pipeline without refitting.

    The lowest validation MAE wins, with ties broken by less clamping, then by a lower penalty. Candidates with
    the same clamping share their fitted preprocessing stages. Returns one row per candidate and split. The best
    candidate's ``loaded_mae`` is computed after reloading its pipeline from ``model_folder``.
    """
    spark = events.sparkSession
    train = materialize(only(events, TRAIN))
    grid = config.tuning

    def fit_preprocessing(clamp_pct: int) -> PipelineModel:
        settings = replace(config.preprocess, tail_share=clamp_pct / 100)
        # Drop constant features, which would make the linear system singular.
        selector = VarianceThresholdSelector(featuresCol=INPUTS, outputCol=FEATURES_COL)
        return Pipeline(
            stages=[*preprocessing_stages(feature_names(settings), settings), selector]
        ).fit(train)

    def fit(candidate: TuningCandidate) -> PipelineModel:
        ridge = Ridge(
            featuresCol=FEATURES_COL,
            labelCol=TARGET,
            predictionCol=PREDICTION_COL,
            penalty=candidate.alpha,
        )
        return Pipeline(stages=[*preprocessing[candidate.clamp_pct].stages, ridge]).fit(
            train
        )

    preprocessing = dict(
        zip(
            grid.clamp_percents,
            run_concurrently(spark, fit_preprocessing, grid.clamp_percents),
        )
    )
    candidates = sorted(
        {
            TuningCandidate(*settings)
            for settings in product(grid.clamp_percents, grid.ridge_penalties)
        }
    )
    pipelines = dict(zip(candidates, run_concurrently(spark, fit, candidates)))
    metrics = dict(
        zip(
            candidates,
            run_concurrently(
                spark,
                lambda model: _evaluate_pipeline(model, events),
                pipelines.values(),
            ),
        )
    )

    if VALIDATION not in metrics[candidates[0]]:
        raise ValueError(
            "There are no validation events on which to choose among the candidates"
        )
    best = min(candidates, key=lambda candidate: metrics[candidate][VALIDATION].mae)
    save_pipeline(spark, pipelines[best], model_folder, **best._asdict())
    loaded_metrics = _evaluate_pipeline(load_pipeline(spark, model_folder), events)
    rows = (
        (
            *candidate,
            *row,
            candidate == best,
            loaded_metrics[split].mae if candidate == best else None,
        )
        for candidate in candidates
        for split, row in metrics[candidate].items()
    )
    return create_small_dataframe(spark, rows, _REPORT_SCHEMA)


def save_pipeline(
    spark: SparkSession, pipeline: PipelineModel, folder: str, **settings: float
) -> None:
    """Save the pipeline in MLlib format. Readers see the previous version until the new manifest is written."""
    name = f"pipeline-{uuid.uuid4().hex}"
    manifests = Manifests(spark, f"{folder}/pipelines")
    pipeline.write().session(spark).save(f"{manifests.folder}/{name}")
    manifests.write(manifests.version() + 1, {"pipeline": name, "settings": settings})


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest pipeline saved to ``folder``."""
    manifests = Manifests(spark, f"{folder}/pipelines")
    if not (version := manifests.version()):
        raise FileNotFoundError(f"No pipeline has been saved to {folder}")
    return (
        PipelineModel.read()
        .session(spark)
        .load(f"{manifests.folder}/{manifests.read(version)['pipeline']}")
    )


def _evaluate_pipeline(pipeline: PipelineModel, events: DataFrame) -> dict[str, Row]:
    """Return the report columns ``split`` through ``mae``, keyed by split."""

    def is_clamped(before: Column, after: Column) -> Column:
        return ~F.isnan(before) & (
            F.abs(after - before)
            > _MOVE_TOLERANCE * F.greatest(F.abs(before), F.lit(1.0))
        )

    predictions = pipeline.transform(events)
    clamped_flags = F.zip_with(
        vector_to_array(F.col(PLAUSIBLE)), vector_to_array(F.col(CLAMPED)), is_clamped
    )
    metrics = predictions.groupBy("split").agg(
        F.count("*").alias("n_events"),
        F.lit(len(get_vector_feature_names(predictions, INPUTS))).alias("n_inputs"),
        F.sum(F.size(F.array_remove(clamped_flags, False))).alias("n_clamped"),
        F.avg(F.abs(F.col(TARGET) - F.col(PREDICTION_COL))).alias("mae"),
    )
    return {row["split"]: row for row in metrics.collect()}
