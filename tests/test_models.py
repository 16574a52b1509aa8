"""Tests for models against closed-form solutions, brute-force references and holdout baselines."""

from __future__ import annotations

import weakref
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from gapline.config import ModelConfig
from gapline.features.names import DIRECTION, FEATURES, TARGET
from gapline.ml import boosting, linear
from gapline.ml.preprocess import FEATURES_COL, Preprocessing
from gapline.ml.split import only
from gapline.ml.training_set import BALANCED_WEIGHT, TrainingSet
from gapline.plans.train import split_events, evaluate_walk_forward
from gapline.queries import models
from gapline.session import setting
from tests.closed_forms import predict_exact_ridge, build_design_matrix, solve_ridge
from tests.support import auc


@pytest.fixture(scope="module")
def events(large_sample):
    return split_events(large_sample)


@pytest.fixture(scope="module")
def table(events):
    return events.orderBy("symbol", "date").toPandas()


@pytest.fixture(scope="module")
def train(events):
    return TrainingSet.build(only(events, "train"))


def predictions(model, df):
    return (
        model.predict(df, "output")
        .orderBy("symbol", "date")
        .select("output")
        .toPandas()
        .output.to_numpy()
    )


def test_ridge_matches_closed_form_solution(events, table, train):
    predicted = predictions(
        linear.fit_ridge(train), train.preprocessing.with_vector(events)
    )
    np.testing.assert_allclose(
        predicted, predict_exact_ridge(table, table.split == "train"), atol=1e-7
    )


def test_logistic_regression_matches_irls_solution(events, table, train):
    is_train = (table.split == "train").to_numpy()
    design_matrix = build_design_matrix(table, is_train)
    x = design_matrix[is_train]
    y = table[DIRECTION].to_numpy()[is_train]
    weights = len(y) / 2 / np.bincount(y)[y]
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients = solve_ridge(
            x, x @ coefficients + (y - p) / (p * (1 - p)), weights * p * (1 - p), 1.0
        )

    predicted = predictions(
        linear.fit_logistic(train), train.preprocessing.with_vector(events)
    )
    np.testing.assert_allclose(
        predicted, 1 / (1 + np.exp(-design_matrix @ coefficients)), atol=1e-5
    )
    assert np.average(predicted[is_train], weights=weights) == pytest.approx(
        0.5, abs=1e-6
    )


def test_walk_forward_refits_pipeline_on_prior_years(events, table):
    years = pd.to_datetime(table.date).dt.year
    results = evaluate_walk_forward(events).orderBy("test_year").collect()
    eligible_years = [
        year for year in sorted(set(years)) if table.date[years < year].nunique() >= 50
    ]
    assert [row.test_year for row in results] == eligible_years
    for row in results:
        is_train = years < row.test_year
        is_test = years == row.test_year
        predicted = predict_exact_ridge(table, is_train)[is_test]
        actual = table[TARGET][is_test]
        assert (row.n_train, row.n_test) == (is_train.sum(), is_test.sum())
        assert row.baseline_mae == pytest.approx(
            (actual - table[TARGET][is_train].mean()).abs().mean()
        )
        assert row.mae == pytest.approx((actual - predicted).abs().mean(), abs=1e-6)
        assert row.corr == pytest.approx(np.corrcoef(actual, predicted)[0, 1], abs=1e-5)


def test_each_ablation_refits_without_its_feature_group(sample):
    events_pdf = split_events(sample).toPandas()
    result = (
        models.feature_group_ablation(sample.spark, sample.root)
        .toPandas()
        .set_index(["left_out", "split"])
    )
    excluded_by_group = {
        "none": [],
        "surprise": [*range(1, 9), 29, 30],
        "market": [*range(9, 19), 29, 30],
        "report_history": range(19, 29),
        "dcf_and_ratings": range(31, 38),
        "snapshots": range(38, 67),
    }
    is_train = events_pdf.split == "train"
    baseline = result.loc["none"].sort_index()
    assert len(result) == 18
    for group, excluded_positions in excluded_by_group.items():
        features = [
            feature
            for position, feature in enumerate(FEATURES, start=1)
            if position not in excluded_positions
        ]
        errors = (
            (predict_exact_ridge(events_pdf, is_train, features) - events_pdf[TARGET])
            .abs()
            .groupby(events_pdf.split)
        )
        metrics = result.loc[group].sort_index()
        assert metrics.n_events.tolist() == errors.size().tolist()
        assert set(metrics.n_inputs) == {
            build_design_matrix(events_pdf, is_train, features).shape[1] - 1
        }
        np.testing.assert_allclose(metrics.mae, errors.mean(), atol=1e-6)
        np.testing.assert_allclose(
            metrics[["auc_change", "mae_change"]],
            metrics[["auc", "mae"]] - baseline[["auc", "mae"]],
        )


@pytest.mark.parametrize("fit", [linear.fit_logistic, boosting.fit_boosted_direction])
def test_classifier_holdout_auc_is_within_tolerance_of_eps_surprise_baseline(
    fit, events, table, train
):
    scored_pdf = table.assign(
        p=predictions(fit(train), train.preprocessing.with_vector(events))
    )
    assert scored_pdf.p.between(0, 1).all()
    for _, holdout_pdf in scored_pdf.query("split != 'train'").groupby("split"):
        assert (
            auc(holdout_pdf[DIRECTION], holdout_pdf.p)
            >= auc(holdout_pdf[DIRECTION], holdout_pdf.eps_surprise_pct) - 0.04
        )


@pytest.mark.parametrize("fit", [linear.fit_ridge, boosting.fit_boosted_gap])
def test_regressor_mae_is_within_tolerance_of_linear_eps_surprise_baseline(
    fit, events, table, train
):
    train_pdf = table.query("split == 'train'")
    baseline = np.polyval(
        np.polyfit(train_pdf.eps_surprise_pct, train_pdf[TARGET], 1),
        table.eps_surprise_pct,
    )
    predicted = predictions(fit(train), train.preprocessing.with_vector(events))
    errors = pd.DataFrame(
        {"model": predicted - table[TARGET], "line": baseline - table[TARGET]}
    ).abs()
    mae_by_split = errors.groupby(table.split).mean()
    assert (mae_by_split.model <= 1.05 * mae_by_split.line).all()


@pytest.fixture(scope="module")
def toy():
    """Build low-cardinality data so that binning is lossless. One feature is constant and one has very large values."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 8, (900, 4)) * [1.0, 1e11, -0.5, 0.0]
    y = 0.1 * (x[:, 0] > 3) - 0.05 * (x[:, 1] > 2e11) + rng.normal(0, 0.03, len(x))
    columns = {
        "symbol": "A",
        "date": range(len(x)),
        "x": x.tolist(),
        TARGET: y,
        DIRECTION: (y > 0.03).astype(int),
    }
    return pd.DataFrame(columns | {BALANCED_WEIGHT: np.where(y > 0.03, 2.0, 0.5)})


def make_toy_training_set(spark, toy, n_partitions=3):
    df = (
        spark.createDataFrame(toy)
        .withColumn(FEATURES_COL, array_to_vector("x"))
        .repartition(n_partitions, "date")
    )
    return TrainingSet(df.cache(), len(toy), Preprocessing((), 1e12))


def test_each_boosted_tree_matches_greedy_tree_on_current_residuals(spark, toy):
    config = ModelConfig(boosting_depth=3, gap_rounds=4)
    train = make_toy_training_set(spark, toy)
    fit_df = train.rows.where(~boosting.is_held_out(train.rows, config))
    fit_pdf = fit_df.orderBy("date").select("x", TARGET).toPandas()
    x = np.stack(fit_pdf.x)
    y = fit_pdf[TARGET].to_numpy()

    def predict_greedy_tree(residuals, mask, depth):
        left_masks = [
            mask & (x[:, column] <= cut)
            for column in range(x.shape[1])
            for cut in np.unique(x[:, column])
        ]
        splits = [
            (left, mask & ~left)
            for left in left_masks
            if 20 <= left.sum() <= mask.sum() - 20
        ]
        if not depth or not splits:
            return mask * residuals[mask].mean()
        best_split = min(
            splits,
            key=lambda split: sum(
                child.sum() * residuals[child].var() for child in split
            ),
        )
        return sum(
            predict_greedy_tree(residuals, child, depth - 1) for child in best_split
        )

    # The first tree is the initial model. Later trees fit the negative gradient of the squared error (2 * residual).
    expected = predict_greedy_tree(y, np.ones(len(y), bool), 3)
    for _ in range(3):
        expected += 0.05 * predict_greedy_tree(
            2 * (y - expected), np.ones(len(y), bool), 3
        )
    np.testing.assert_allclose(
        predictions(boosting.fit_boosted_gap(train, config), fit_df),
        expected,
        atol=1e-12,
    )


@pytest.mark.parametrize("label", [TARGET, DIRECTION])
def test_reported_losses_match_returned_model(spark, toy, label):
    config = ModelConfig()
    train = make_toy_training_set(spark, toy)
    losses, model, _ = boosting.trace_with_early_stopping(train, label, 8, config)
    holdout_df = boosting.BoostedPredictor(model).predict(
        train.rows.where(boosting.is_held_out(train.rows, config)), "p"
    )
    y, p = F.col(label), F.col("p")
    loss = (
        (y - p) ** 2 if label == TARGET else -F.log(F.when(y == 1, p).otherwise(1 - p))
    )
    assert model.getNumTrees == len(losses) == 8
    assert holdout_df.agg(F.avg(loss), F.count("*")).first() == (
        pytest.approx(losses[-1]),
        len(toy) / 10,
    )
    assert (
        model.getMaxBins(),
        model.getMinInstancesPerNode(),
        max(tree.depth for tree in model.trees),
    ) == (255, 20, 6)


def test_early_stopping_is_independent_of_initial_round_count(spark, toy, monkeypatch):
    config = ModelConfig(boosting_depth=1, patience=2, min_improvement=5e-5)
    train = make_toy_training_set(spark, toy)
    expected_losses = boosting.trace_with_early_stopping(
        train, TARGET, 500, config
    ).holdout_losses
    monkeypatch.setattr(boosting, "_FIRST_ROUNDS", 2)
    assert boosting.trace_with_early_stopping(
        train, TARGET, 500, config
    ).holdout_losses == pytest.approx(expected_losses)
    assert (
        4
        < boosting.fit_boosted_gap(train, config).model.getNumTrees
        == len(expected_losses)
        < 32
    )


def test_early_stopping_compares_against_loss_before_patience_window():
    config = ModelConfig(patience=2, min_improvement=0.1)
    assert not boosting.should_stop_early([5, 5], config)
    assert boosting.should_stop_early([9, 5, 4.95, 6], config)
    assert not boosting.should_stop_early([1, 5, 4.8, 6], config)


def test_loss_trace_ends_at_first_plateau(sample):
    trace = (
        models.boosting_early_stopping(sample.spark, sample.root)
        .orderBy("round_no")
        .toPandas()
    )
    losses = trace.holdout_loss.tolist()
    plateau_rounds = [
        end
        for end in range(11, len(losses) + 1)
        if min(losses[end - 10 : end]) >= losses[end - 11] - 1e-7
    ]
    assert plateau_rounds == [len(trace)]
    assert trace.round_no.tolist() == list(range(1, len(trace) + 1))
    assert trace.fit_loss.is_monotonic_decreasing
    assert trace.index[trace.is_best].tolist() == [np.argmin(losses)]


def get_leaf_indices(forest, df):
    leaves = (
        forest.transform(df, {forest.leafCol: "leaves"})
        .orderBy("date")
        .select("leaves")
        .collect()
    )
    return np.array([row.leaves.toArray() for row in leaves], int)


def make_continuous_events(spark, size):
    """Build events with unique feature values so that any change in binning is detectable."""
    rng = np.random.default_rng(7)
    events_pdf = pd.DataFrame(rng.normal(size=(size, 4)), columns=FEATURES[:4]).assign(
        symbol="A", date=range(size)
    )
    events_pdf[TARGET] = 0.05 * events_pdf[FEATURES[0]] + rng.normal(0, 0.03, size)
    return spark.createDataFrame(
        events_pdf.assign(**{DIRECTION: (events_pdf[TARGET] > 0).astype(int)})
    ).cache()


def make_continuous_training_set(events):
    return TrainingSet.from_fitted(
        events, Preprocessing.fit(events, features=FEATURES[:4])
    )


@pytest.mark.parametrize("fit", [boosting.fit_boosted_gap])
def test_trees_depend_on_seed_but_not_on_partitions_or_cores(spark, fit, monkeypatch):
    config = ModelConfig(
        gap_trees=3, direction_trees=3, gap_rounds=3, forest_min_leaf=200
    )
    events = make_continuous_events(spark, 12_000)

    def fit_and_predict(cores, config):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with setting(spark, "spark.sql.shuffle.partitions", str(cores)):
            train = make_continuous_training_set(events.repartition(cores))
            return predictions(fit(train, config), train.rows)

    expected = fit_and_predict(2, config)
    np.testing.assert_allclose(fit_and_predict(13, config), expected, atol=1e-12)
    assert not np.allclose(fit_and_predict(2, replace(config, seed=1)), expected)


@pytest.mark.parametrize(
    ("query", "output", "bounds"),
    [
        (models.logistic_direction_model, "prob_up", (0, 1)),
        (models.boosted_direction_model, "prob_up", (0, 1)),
        (models.forest_direction_model, "prob_up", (0, 1)),
        (models.ridge_gap_model, "expected_ret", (-1, 1)),
        (models.boosted_gap_model, "expected_ret", (-1, 1)),
        (models.forest_gap_model, "expected_ret", (-0.5, 0.5)),
    ],
)
def test_every_model_handles_dirty_market_data(rough, query, output, bounds):
    scored_pdf = query(rough.spark, rough.root).toPandas()
    assert set(scored_pdf.split) == {"train", "bt", "fw"}
    assert not scored_pdf.duplicated(["symbol", "date"]).any()
    assert scored_pdf[output].between(*bounds).all()
