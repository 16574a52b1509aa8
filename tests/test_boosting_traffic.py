"""Tests that iterative boosting's shuffles and writes do not grow with the round count. All events are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark import RDD

from gapline.config import ModelConfig
from gapline.ml import boosting, large_boosting
from tests.test_models import (
    make_continuous_events,
    make_continuous_training_set,
    predictions,
)


@pytest.fixture(scope="module")
def train(spark):
    return make_continuous_training_set(make_continuous_events(spark, 6000))


@pytest.mark.parametrize(("gathered_events", "merges"), [(0, 0), (2**15, 1)])
def test_events_are_not_shuffled_or_checkpointed_per_round(
    train, monkeypatch, gathered_events, merges
):
    call_counts = Counter()

    def count_calls(name, method):
        return lambda *args, **kwargs: call_counts.update([name]) or method(
            *args, **kwargs
        )

    for name in ("partitionBy", "repartition", "checkpoint"):
        monkeypatch.setattr(RDD, name, count_calls(name, getattr(RDD, name)))
    monkeypatch.setattr(large_boosting, "_MAX_GATHERED_EVENTS", gathered_events)
    model = boosting.fit_boosted_gap(
        train, ModelConfig(boosting_depth=2, gap_rounds=12)
    )
    assert len(model.trees) == 12 and call_counts == Counter(
        checkpoint=1, repartition=merges
    )


@pytest.mark.parametrize("fan_in", [2, 8])
def test_distributed_histogram_subtraction_matches_single_partition_fit(
    train, monkeypatch, fan_in
):
    config = ModelConfig(gap_rounds=3)
    expected = boosting.fit_boosted_gap(train, config)
    monkeypatch.setattr(large_boosting, "_MAX_GATHERED_EVENTS", 0)
    monkeypatch.setattr(large_boosting, "_ROUNDS_PER_UPDATE", 1)
    monkeypatch.setattr(large_boosting, "_FAN_IN", fan_in)
    model = boosting.fit_boosted_gap(train, config)
    assert model.fit_losses == pytest.approx(expected.fit_losses, rel=1e-12)
    np.testing.assert_allclose(
        predictions(model, train.rows),
        predictions(expected, train.rows),
        rtol=0,
        atol=1e-12,
    )


def test_empty_partition_produces_zero_histograms():
    empty_partition = np.zeros((0, 2), np.uint8), np.zeros(0), np.zeros(0, int)
    histograms = large_boosting._build_histograms(
        *empty_partition, [1, 4], np.array([3, 2])
    )
    assert histograms.shape == (2, 2, 5) and not histograms.any()
