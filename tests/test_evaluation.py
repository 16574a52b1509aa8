"""Tests for the date split, preprocessing, metrics and long/flat strategy, using hand-computed results."""

from __future__ import annotations

import math
from dataclasses import asdict

import pytest

from gapline.config import Config, SplitConfig, StrategyConfig
from gapline.evaluation import metrics, strategy
from gapline.features.names import TARGET
from gapline.ml.preprocess import FEATURES_COL, FeatureStatistics, Preprocessing
from gapline.ml.split import TooFewDatesError, split_by_date
from gapline.operators.reshape import create_small_dataframe
from tests.support import collect_column, day, collect_rows


def test_fifty_dates_split_31_10_9_and_fewer_fail(spark):
    def make_events_df(n_dates):
        return create_small_dataframe(
            spark, [(day(offset),) for offset in range(n_dates)] * 2, "date date"
        )

    assert collect_rows(split_by_date(make_events_df(50)).groupBy("split").count()) == [
        ("bt", 20),
        ("fw", 18),
        ("train", 62),
    ]
    with pytest.raises(TooFewDatesError, match="49"):
        split_by_date(make_events_df(49))


def test_config_is_validated_and_round_trips_through_dict():
    config = Config.from_dict(
        {"strategy": {"thresholds": [0.7]}, "split": {"min_dates": 9}}
    )
    assert (config.strategy.thresholds, config.split.min_dates, config.features) == (
        (0.7,),
        9,
        Config().features,
    )
    assert Config.from_dict(asdict(config)) == config
    with pytest.raises(ValueError, match="sections"):
        Config.from_dict({"splits": {}})
    with pytest.raises(ValueError, match="fractions"):
        SplitConfig(train_fraction=0.8)


def test_preprocessing_uses_train_statistics_only(spark):
    schema = "skewed double, gappy double, never double"
    train_rows = [
        (1.0, 1e12, None),
        (2.0, 1.1e12, None),
        (3.0, math.nan, None),
        (100.0, -math.inf, None),
    ]
    preprocessing = Preprocessing.fit(
        create_small_dataframe(spark, train_rows, schema),
        features=["skewed", "gappy", "never"],
    )
    assert preprocessing.statistics == (
        FeatureStatistics(
            "skewed", pytest.approx(1.03), pytest.approx(97.09), 2.5, False
        ),
        FeatureStatistics("gappy", 1e12, 1e12, 1e12, True),
        FeatureStatistics("never", None, None, None, True),
    )

    test_df = create_small_dataframe(
        spark, [(1, None, 5.0, 7.0), (2, 500.0, None, 7.0)], f"id int, {schema}"
    )
    inputs = {
        (row.id, row.input_name): row.value
        for row in preprocessing.to_inputs(test_df, "id").collect()
    }
    input_names = ("skewed", "gappy", "missing_gappy", "missing_never")
    assert [inputs.pop((1, name)) for name in input_names] == [2.5, 1e12, 0.0, 1.0]
    assert [inputs.pop((2, name)) for name in input_names] == [
        pytest.approx(97.09),
        1e12,
        1.0,
        1.0,
    ]
    assert not inputs
    assert list(preprocessing.with_vector(spark.range(1)).first()[FEATURES_COL]) == [
        2.5,
        1.0,
    ]


def predictions(spark, output_col, **pairs_by_model):
    rows = [
        (model, "bt", *pair)
        for model, pairs in pairs_by_model.items()
        for pair in pairs
    ]
    return create_small_dataframe(
        spark, rows, f"model string, split string, {TARGET} double, {output_col} double"
    )


def test_direction_metrics_with_ties_and_a_single_class(spark):
    tied_pairs = [(-0.1, 0.1), (0.0, 0.5), (0.1, 0.5), (0.1, 0.9)]
    metrics_df = metrics.compute_direction_metrics(
        predictions(spark, "prob_up", tied=tied_pairs, all_down=[(-0.1, 0.2)])
    )
    assert collect_rows(metrics_df, "model", "acc", "f1", "auc") == [
        ("all_down", 1.0, 0.0, None),
        ("tied", 0.75, 0.8, 0.875),
    ]


def test_gap_metrics_for_a_constant_target(spark):
    predictions_df = predictions(
        spark, "expected_ret", exact=[(0.1, 0.1)] * 3, off=[(0.1, 0.1), (0.1, 0.3)]
    )
    assert collect_rows(
        metrics.compute_gap_metrics(predictions_df), "model", "r2", "corr"
    ) == [("exact", 1.0, None), ("off", 0.0, None)]


def test_ranking_puts_nulls_last_and_breaks_ties_by_model_order(spark):
    scores = {"z": None, "y": 0.7, "x": 0.7, "w": 0.6}
    rows = [
        (task, model, "bt", score, score)
        for task in ("cls", "reg")
        for model, score in scores.items()
    ]
    metrics_df = create_small_dataframe(
        spark, rows, "task string, model string, split string, auc double, mae double"
    )
    ranking = collect_rows(
        metrics.rank_models(metrics_df, list(scores)), "task", "bt_rank", "model"
    )
    assert "".join(model for *_, model in ranking) == "yxwz" + "wyxz"


def make_signals_df(spark, **pairs_by_split):
    events = [
        (split, *pair) for split, pairs in pairs_by_split.items() for pair in pairs
    ]
    rows = [("A", day(offset), *event) for offset, event in enumerate(events)]
    return create_small_dataframe(
        spark,
        rows,
        f"symbol string, date date, split string, prob_up double, {TARGET} double",
    )


def test_transaction_costs_apply_to_entries_and_exits(spark):
    signals_df = make_signals_df(spark, bt=[(0.7, 0.02), (0.5, -0.01), (0.3, 0.05)])
    config = StrategyConfig(thresholds=(0.5,))
    assert collect_column(
        strategy.compute_positions(signals_df, config), "net"
    ) == pytest.approx([0.019, -0.01, -0.001])
    result = strategy.sweep_thresholds(signals_df, config).first()
    assert (result.tot_ret, result.sharpe) == pytest.approx(
        (0.007801, 2.8519), rel=1e-4
    )


def test_threshold_is_selected_on_validation_split_and_each_split_starts_flat(spark):
    signals_df = make_signals_df(
        spark,
        bt=[(0.47, -0.2), (0.9, 0.01), (0.9, 0.02)],
        fw=[(0.47, 0.2), (0.47, 0.21)],
    )
    sweep_df = strategy.sweep_thresholds(signals_df)
    assert collect_rows(sweep_df.filter("is_best"), "split", "threshold", "n_long") == [
        ("bt", 0.5, 2),
        ("fw", 0.5, 0),
    ]
    assert collect_rows(
        sweep_df.filter("is_best AND split = 'fw'"), "sharpe", "tot_ret"
    ) == [(0.0, 0.0)]
    assert strategy.sweep_thresholds(
        signals_df, StrategyConfig(thresholds=())
    ).isEmpty()


def test_thresholds_with_the_same_positions_tie_exactly(spark):
    columns = (
        "string(id % 97) AS symbol",
        "date_from_unix_date(int(id / 97)) AS date",
        f"sin(id) / 9 AS {TARGET}",
    )
    signals_df = spark.range(20_000).selectExpr(
        *columns, "'bt' AS split", "if(id % 3 = 0, 0.1D, 0.9D) AS prob_up"
    )
    sweep_rows = strategy.sweep_thresholds(signals_df).orderBy("threshold").collect()
    assert len({(row.sharpe, row.tot_ret) for row in sweep_rows}) == 1
    assert [row.is_best for row in sweep_rows] == [True, False, False, False]
