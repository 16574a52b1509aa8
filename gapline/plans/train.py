"""Train candidate models on the stored tables, evaluate them and save the best."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapline.config import Config
from gapline.evaluation.metrics import (
    CLASSIFICATION,
    REGRESSION,
    compute_direction_metrics,
    compute_gap_metrics,
    rank_models,
    combine_task_metrics,
)
from gapline.evaluation.screening import compute_target_correlations
from gapline.evaluation.strategy import sweep_thresholds
from gapline.features.events import (
    REQUIRED_FOR_TRAINING,
    filter_complete_cases,
    build_event_features,
    panel,
    with_required_values,
)
from gapline.features.names import DIRECTION, FEATURE_GROUPS, TARGET
from gapline.functions.aggregates import correlation
from gapline.ml.boosting import fit_boosted_direction, fit_boosted_gap
from gapline.ml.bundle import ModelBundle
from gapline.ml.forests import fit_forest_direction, fit_forest_gap
from gapline.ml.linear import fit_logistic, fit_ridge
from gapline.ml.predictor import Predictor
from gapline.ml.preprocess import FEATURES_COL, Preprocessing, feature_names
from gapline.ml.split import TRAIN, VALIDATION, event_dates, only, split_by_date
from gapline.ml.training_set import TrainingSet
from gapline.operators.reshape import create_small_dataframe, union_by_name, to_long
from gapline.schemas import Table
from gapline.session import materialize, run_concurrently, run_jobs_concurrently
from gapline.sources.store import Store
from gapline.sources.tables import TableSource

log = logging.getLogger(__name__)

CLASSIFIERS = (fit_logistic, fit_boosted_direction, fit_forest_direction)
REGRESSORS = (fit_ridge, fit_boosted_gap, fit_forest_gap)

# Tie-break order for equal validation scores, simplest model first.
_MODEL_PRECEDENCE = ("logistic", "ridge", "boosted", "forest")

MODEL_METRICS = Table(
    name="model_metrics",
    key=("task", "model", "split"),
    columns={
        **dict.fromkeys(("task", "model", "split"), "string"),
        "n_events": "bigint",
        **dict.fromkeys(("acc", "f1", "auc", "mae", "r2", "corr"), "double"),
        "is_best": "boolean",
        "best_threshold": "double",
        "sharpe": "double",
    },
)

FEATURE_CORRELATIONS = Table(
    name="feature_correlations",
    key=("feature",),
    columns={
        "feature": "string",
        "n_pairs": "bigint",
        "corr": "double",
        "corr_rank": "int",
    },
)


@dataclass(frozen=True, eq=False)
class TrainingRun:
    """The saved best models, the metrics of all candidates, and the feature correlations on the train split."""

    bundle: ModelBundle
    metrics: DataFrame
    correlations: DataFrame


def split_cases(source: TableSource, config: Config = Config()) -> DataFrame:
    """Return the complete cases with only their key, split and the columns required for training."""
    cases = filter_complete_cases(
        with_required_values(panel(source, config.features), config.features)
    )
    return split_by_date(
        cases.select("symbol", "date", *REQUIRED_FOR_TRAINING), config.split
    )


def split_events(
    source: TableSource, config: Config = Config(), featured: DataFrame | None = None
) -> DataFrame:
    """Return the complete cases with their split, estimates, labels and features.

    Pass the output of ``build_event_features`` for ``source`` as ``featured`` to avoid another scan of all bars.
    """
    cases = filter_complete_cases(
        build_event_features(source, config.features) if featured is None else featured
    )
    columns = (
        "symbol",
        "date",
        "eps_est",
        "rev_est",
        TARGET,
        DIRECTION,
        *feature_names(config.preprocess),
    )
    return split_by_date(cases.select(*columns), config.split)


def fit_linear_bundle(events: DataFrame, config: Config = Config()) -> ModelBundle:
    """Fit a bundle of the logistic and ridge models on the train split, skipping model selection for speed."""
    train = TrainingSet.build(only(events, TRAIN), config.preprocess)
    models = run_concurrently(
        events.sparkSession,
        lambda fit: fit(train, config.models),
        (fit_logistic, fit_ridge),
    )
    return ModelBundle(train.preprocessing, *models, config=config)


def train_and_save(
    source: TableSource, model_folder: str, config: Config = Config()
) -> TrainingRun:
    """Fit all six candidates on the train split, and save the best model for each task without refitting.

    Each candidate scores the events as soon as it is fitted, without waiting for the slower ones. The metrics and
    feature correlations are written to the ``reports`` store under ``model_folder``. Raises ``TooFewDatesError``
    before anything is saved if the events cannot be split.
    """
    events = split_events(source, config)
    spark = events.sparkSession
    train_events = only(events, TRAIN)
    train = TrainingSet.build(train_events, config.preprocess)
    vectors = train.preprocessing.with_vector(events)

    def fit_and_score(fit: Callable[..., Predictor]) -> tuple[Predictor, DataFrame]:
        model = fit(train, config.models)
        return model, materialize(
            _predict_with_models(
                vectors, [model], "prob_up" if fit in CLASSIFIERS else "expected_ret"
            )
        )

    fit_results, correlations = run_jobs_concurrently(
        spark,
        lambda: run_concurrently(spark, fit_and_score, CLASSIFIERS + REGRESSORS),
        lambda: materialize(
            compute_target_correlations(train_events, train.preprocessing.features)
        ),
    )
    fitted_models, predictions = zip(*fit_results)
    candidates = {
        CLASSIFICATION: fitted_models[: len(CLASSIFIERS)],
        REGRESSION: fitted_models[len(CLASSIFIERS) :],
    }
    direction_predictions = union_by_name(predictions[: len(CLASSIFIERS)])
    metrics = materialize(
        combine_task_metrics(
            direction_predictions, union_by_name(predictions[len(CLASSIFIERS) :])
        )
    )

    best_names = dict(
        rank_models(metrics, _MODEL_PRECEDENCE)
        .filter("is_best")
        .select("task", "model")
        .collect()
    )
    best_models = (
        model
        for task, models in candidates.items()
        for model in models
        if model.name == best_names[task]
    )
    bundle = ModelBundle(train.preprocessing, *best_models, config=config)
    bundle.save(spark, model_folder)
    log.info(
        "Saved %s, fitted on %d events, to %s", best_names, train.size, model_folder
    )

    report_store = Store(spark, f"{model_folder}/reports")
    report_store.replace(
        {
            MODEL_METRICS: _build_metrics_report(
                metrics, direction_predictions, bundle
            ),
            FEATURE_CORRELATIONS: correlations,
        }
    )
    return TrainingRun(
        bundle,
        report_store.read(MODEL_METRICS),
        report_store.read(FEATURE_CORRELATIONS),
    )


def evaluate_walk_forward(events: DataFrame, config: Config = Config()) -> DataFrame:
    """For each test year, refit preprocessing and ridge on all earlier years and evaluate on that year.

    A test year needs at least ``min_dates`` earlier event dates. The baseline predicts the train mean.
    """
    dates_per_year = Counter(date.year for date in event_dates(events))
    prior_date_counts = accumulate(dates_per_year.values(), initial=0)
    test_years = [
        year
        for year, n_dates in zip(dates_per_year, prior_date_counts)
        if n_dates >= config.split.min_dates
    ]

    def evaluate_year(year: int) -> tuple:
        train = TrainingSet.build(
            events.filter(F.year("date") < year), config.preprocess
        )
        test = train.preprocessing.with_vector(events.filter(F.year("date") == year))
        actual = F.col(TARGET)
        predicted = F.col("expected_ret")
        train_mean = train.rows.agg(F.avg(TARGET)).first()[0]
        metric_exprs = (
            F.avg(F.abs(actual - train_mean)),
            F.avg(F.abs(actual - predicted)),
            correlation(predicted, actual),
        )
        metrics = (
            fit_ridge(train, config.models)
            .predict(test, "expected_ret")
            .agg(F.count("*"), *metric_exprs)
        )
        return (year, train.size, *metrics.first())

    schema = "test_year int, n_train bigint, n_test bigint, baseline_mae double, mae double, corr double"
    return create_small_dataframe(
        events.sparkSession,
        run_concurrently(events.sparkSession, evaluate_year, test_years),
        schema,
    )


def ablate_feature_groups(
    events: DataFrame,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
    config: Config = Config(),
) -> DataFrame:
    """Fit the linear models without each feature group, and compare per split to the all-features baseline 'none'."""
    train_events, groups = only(events, TRAIN), {"none": (), **groups}
    full_preprocessing = Preprocessing.fit(train_events, config.preprocess)

    def score_without_group(name: str) -> DataFrame:
        train = TrainingSet.from_fitted(
            train_events, full_preprocessing.without(groups[name])
        )
        bundle = ModelBundle(
            train.preprocessing,
            fit_logistic(train, config.models),
            fit_ridge(train, config.models),
        )
        return bundle.score(events).select(
            F.lit(name).alias("model"), "split", TARGET, "prob_up", "expected_ret"
        )

    scored = materialize(
        union_by_name(
            run_concurrently(events.sparkSession, score_without_group, groups)
        )
    )
    metrics = (
        compute_direction_metrics(scored)
        .drop("n_events")
        .join(compute_gap_metrics(scored), ["model", "split"])
    )
    ablated_group = F.col("model")
    split_window = Window.partitionBy("split")
    n_inputs = F.coalesce(
        *(
            F.when(
                ablated_group == name, full_preprocessing.without(groups[name]).n_inputs
            )
            for name in groups
        )
    )
    metric_deltas = (
        (
            F.col(name)
            - F.max(F.when(ablated_group == "none", F.col(name))).over(split_window)
        ).alias(f"{name}_change")
        for name in ("auc", "mae")
    )
    count_columns = ("n_events", n_inputs.alias("n_inputs"))
    return metrics.select(
        ablated_group.alias("left_out"),
        "split",
        *count_columns,
        "auc",
        "mae",
        *metric_deltas,
    )


def _predict_with_models(
    vectors: DataFrame, models: Sequence[Predictor], output_column: str
) -> DataFrame:
    """Score the events in a single pass, returning one row per event and model.

    The raw features are dropped first because a large forest materializes the rows that it scores.
    """
    id_columns = ("symbol", "date", "split", TARGET)
    vectors = vectors.select(*id_columns, FEATURES_COL)
    for model in models:
        vectors = model.predict(vectors, model.name)
    predictions = to_long(
        vectors, id_columns, [model.name for model in models], "model"
    )
    return predictions.withColumnRenamed("value", output_column)


def _build_metrics_report(
    metrics: DataFrame, direction_predictions: DataFrame, bundle: ModelBundle
) -> DataFrame:
    """Flag the selected models, and add the best threshold and Sharpe ratio to the classifier's validation row."""
    validation_predictions = only(direction_predictions, VALIDATION).filter(
        F.col("model") == bundle.classifier.name
    )
    sweep = sweep_thresholds(validation_predictions, bundle.config.strategy)
    threshold, sharpe = sweep.filter("is_best").select(
        "threshold", "sharpe"
    ).first() or (None, None)

    is_classifier = F.col("task") == CLASSIFICATION
    is_best = F.col("model") == F.when(is_classifier, bundle.classifier.name).otherwise(
        bundle.regressor.name
    )
    is_sweep_row = is_best & is_classifier & (F.col("split") == VALIDATION)
    sweep_columns = {
        "best_threshold": F.when(is_sweep_row, threshold),
        "sharpe": F.when(is_sweep_row, sharpe),
    }
    return metrics.withColumns({"is_best": is_best, **sweep_columns})
