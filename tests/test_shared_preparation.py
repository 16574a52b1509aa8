"""Test that bin edges and holdout splits shared between models are computed only once. All events are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from gapline.config import ModelConfig
from gapline.ml import boosting
from gapline.session import run_concurrently
from tests.test_models import make_continuous_events, make_continuous_training_set

CONFIG = ModelConfig(direction_rounds=1, gap_rounds=1, direction_trees=1, gap_trees=1)


@pytest.fixture(scope="module")
def train(spark):
    return make_continuous_training_set(make_continuous_events(spark, 6000))


def test_boosted_models_share_holdout_and_bin_edges_unless_seed_differs(
    spark, train, monkeypatch
):
    seeds = []
    original_is_held_out = boosting.is_held_out
    monkeypatch.setattr(
        boosting,
        "is_held_out",
        lambda df, config: seeds.append(config.seed)
        or original_is_held_out(df, config),
    )
    fit_fns = boosting.fit_boosted_direction, boosting.fit_boosted_gap
    direction_model, gap_model = run_concurrently(
        spark, lambda fit_fn: fit_fn(train, CONFIG), fit_fns
    )
    reseeded_model = boosting.fit_boosted_gap(train, replace(CONFIG, seed=1))
    assert (
        seeds == [42, 1]
        and direction_model.cuts is gap_model.cuts
        and reseeded_model.cuts != gap_model.cuts
    )
