"""Tests for incremental boosting, using MLlib's fit as the reference. All events are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from gapline.config import ModelConfig
from gapline.features.names import DIRECTION, TARGET
from gapline.ml import boosting, large_boosting
from gapline.ml.bundle import ModelBundle
from tests.support import assert_same_rows
from tests.test_models import (
    make_continuous_events,
    make_continuous_training_set,
    predictions,
)


@pytest.fixture(scope="module")
def events(spark):
    return make_continuous_events(spark, 6000)


@pytest.fixture(scope="module")
def train(events):
    return make_continuous_training_set(events)


@pytest.fixture
def grown(monkeypatch):
    """Record the number of trees trained by each fit, including discarded fits."""
    tree_counts = []
    original_fit = boosting._fit
    original_next_tree = large_boosting._next_tree
    monkeypatch.setattr(
        boosting,
        "_fit",
        lambda *args: tree_counts.append(args[2]) or original_fit(*args),
    )
    monkeypatch.setattr(
        large_boosting,
        "_next_tree",
        lambda *args: tree_counts.append(1) or original_next_tree(*args),
    )
    return tree_counts


@pytest.mark.parametrize(
    ("label", "gathered_events"), [(TARGET, 0), (TARGET, 5000), (DIRECTION, 2**15)]
)
def test_trees_from_aggregates_and_collected_events_match_mllib(
    train, monkeypatch, label, gathered_events
):
    monkeypatch.setattr(large_boosting, "_MAX_GATHERED_EVENTS", gathered_events)
    monkeypatch.setattr(large_boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    config = ModelConfig(boosting_depth=4)
    losses, model, fit_df = boosting.trace_with_early_stopping(train, label, 3, config)
    mllib_model = boosting._fit(fit_df, label, 3, config)
    is_holdout = boosting.is_held_out(train.rows, config)
    assert losses == pytest.approx(
        boosting._evaluate_round_losses(mllib_model, train.rows.where(is_holdout)),
        rel=1e-9,
    )
    assert model.fit_losses == pytest.approx(
        boosting._evaluate_round_losses(mllib_model, fit_df), rel=1e-9
    )
    mllib_predictions = predictions(boosting.BoostedPredictor(mllib_model), train.rows)
    np.testing.assert_allclose(
        predictions(model, train.rows), mllib_predictions, atol=1e-12
    )


def test_loss_trace_trains_one_extra_tree_with_early_stopping(train, grown):
    config = ModelConfig(boosting_depth=2, patience=2, min_improvement=1e-4)
    trace = boosting.gap_loss_trace(train, config).orderBy("round_no").toPandas()
    losses = trace.holdout_loss.tolist()
    assert [
        end
        for end in trace.round_no
        if boosting.should_stop_early(losses[:end], config)
    ] == [len(trace)]
    assert trace.fit_loss.is_monotonic_decreasing and sum(grown) == len(trace) + 1


def test_gap_model_discards_one_tree_on_early_stop_or_max_rounds(train, grown):
    early_stopped_model = boosting.fit_boosted_gap(
        train, ModelConfig(boosting_depth=2, patience=2, min_improvement=1.0)
    )
    assert sum(grown) == 4 and len(early_stopped_model.trees) == 3
    max_rounds_model = boosting.fit_boosted_gap(train, ModelConfig(gap_rounds=2))
    assert sum(grown) == 4 + 3 and len(max_rounds_model.trees) == 2


def test_saved_bundle_of_early_stopped_models_scores_without_retraining(
    spark, events, train, grown, tmp_path
):
    config = ModelConfig(boosting_depth=2, patience=2, min_improvement=1.0)
    fit_functions = boosting.fit_boosted_direction, boosting.fit_boosted_gap
    bundle = ModelBundle(
        train.preprocessing, *(fit(train, config) for fit in fit_functions)
    )
    bundle.save(spark, str(tmp_path))
    loaded = ModelBundle.load(spark, str(tmp_path))
    expected = bundle.score(events).toArrow()
    assert_same_rows(
        loaded.score(events.union(events)).toArrow(),
        expected.take([*range(len(expected))] * 2),
    )
    assert loaded.score(events.limit(0)).collect() == [] and sum(grown) == 2 * 4
