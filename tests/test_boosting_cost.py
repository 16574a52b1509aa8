"""Tests for the partition and round counts that determine boosting's shuffle cost. All events are synthetic."""

from __future__ import annotations

import pytest

from gapline.config import ModelConfig
from gapline.features.names import DIRECTION, TARGET
from gapline.ml import boosting
from tests.test_models import make_continuous_events, make_continuous_training_set


@pytest.fixture(scope="module")
def train(spark):
    return make_continuous_training_set(make_continuous_events(spark, 26_000))


@pytest.mark.parametrize("label", [DIRECTION, TARGET])
def test_reducing_partition_count_preserves_losses(train, label):
    config = ModelConfig(boosting_depth=2)
    is_held_out = boosting.is_held_out(train.rows, config)
    model = boosting._fit(train.rows.filter(~is_held_out), label, 3, config)
    expected_losses = boosting._evaluate_round_losses(
        model, train.rows.filter(is_held_out)
    )
    losses, _, fit_df = boosting.trace_with_early_stopping(train, label, 3, config)
    assert (train.rows.rdd.getNumPartitions(), fit_df.rdd.getNumPartitions()) == (6, 3)
    assert fit_df.count() == 23_400 and losses == pytest.approx(
        expected_losses, rel=1e-9
    )


def test_initial_round_count_increases_with_event_count():
    schedules = [
        list(boosting._rounds_to_try(n_events, 500))
        for n_events in (900, 200_000, 2_000_000)
    ]
    assert schedules == [[32, 64, 128, 256, 500], [256, 500], [500]]


def test_round_schedule_skips_counts_just_below_maximum():
    assert list(boosting._rounds_to_try(20_000, 300)) == [128, 300]
    assert list(boosting._rounds_to_try(900, 40)) == [40]
