"""Tests for table-backed random forests against brute-force references. All events are synthetic."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from gapline.config import ModelConfig
from gapline.features.names import DIRECTION, TARGET
from gapline.ml import large_forests
from gapline.ml.branches import NODE_DTYPE, grow_subtree, find_leaf_indices
from gapline.ml.preprocess import FEATURES_COL
from tests.test_models import (
    make_continuous_events,
    make_continuous_training_set,
    predictions,
)

CONFIG = ModelConfig(gap_trees=30, direction_trees=30)


@pytest.fixture(scope="module")
def events(spark):
    return make_continuous_events(spark, 1200).withColumn(
        DIRECTION, (F.col(TARGET) > 0.03).cast("int")
    )


@pytest.fixture(scope="module")
def train(events):
    return make_continuous_training_set(events)


def assert_mean_of_whole_trees(model, train, label_col, weight_col):
    assigned_rows = (
        model.trunks.transform(train.rows)
        .orderBy("date")
        .select(FEATURES_COL, "_cells", label_col, weight_col)
        .collect()
    )
    x, cells, labels, weights = (np.array(column) for column in zip(*assigned_rows))
    bins = np.column_stack(
        [
            (x[:, [feature_index]] > cuts).sum(axis=1)
            for feature_index, cuts in enumerate(model.cuts)
        ]
    )
    leaf_ids = np.full((30, train.size), -1)
    for trunk, cell, tree, nodes in model.branches.collect():
        in_cell = cells[:, trunk] == cell
        leaf_ids[tree, in_cell] = cell * train.size + find_leaf_indices(
            np.frombuffer(nodes, NODE_DTYPE), bins[in_cell]
        )
    dense_leaf_ids = [np.unique(ids, return_inverse=True)[1] for ids in leaf_ids]
    tree_predictions = [
        (np.bincount(ids, weights * labels) / np.bincount(ids, weights))[ids]
        for ids in dense_leaf_ids
    ]
    assert (
        leaf_ids.min() >= 0
        and cells.max() > 1
        and len(np.unique(dense_leaf_ids, axis=0)) == 30
    )
    assert min(np.bincount(ids).min() for ids in dense_leaf_ids) == 10
    np.testing.assert_allclose(
        predictions(model, train.rows), np.mean(tree_predictions, axis=0), atol=1e-5
    )


@pytest.mark.parametrize("weight_choices", [[1.0], [0.5, 2.0]])
@pytest.mark.parametrize("max_depth", [2, 30])
def test_subtree_without_feature_subsampling_matches_greedy_tree(
    weight_choices, max_depth
):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 8, (400, 3), np.uint8)
    y = rng.normal(size=400)
    w = rng.choice(weight_choices, 400)

    def weighted_squared_error(mask):
        return w[mask] @ (y[mask] - np.average(y[mask], weights=w[mask])) ** 2

    def predict_greedy_tree(mask, depth):
        left_masks = [mask & (column <= cut) for column in bins.T for cut in range(8)]
        splits = [
            (left, mask & ~left)
            for left in left_masks
            if 10 <= left.sum() <= mask.sum() - 10
        ]
        if not depth or not splits:
            return mask * np.average(y[mask], weights=w[mask])
        return sum(
            predict_greedy_tree(child, depth - 1)
            for child in min(
                splits, key=lambda split: sum(map(weighted_squared_error, split))
            )
        )

    subtree = grow_subtree(
        bins, y, w, rng, n_candidates=3, min_leaf=10, max_depth=max_depth
    )
    np.testing.assert_allclose(
        subtree["mean"][find_leaf_indices(subtree, bins)],
        predict_greedy_tree(np.ones(400, bool), max_depth),
    )


def test_bin_edges_are_exact_quantiles_even_with_duplicates(train):
    x = vector_to_array(FEATURES_COL)
    features_df = train.rows.select(
        array_to_vector(F.array(x[0], F.rint(x[1]), F.lit(7.0))).alias(FEATURES_COL)
    )
    values = np.array([row[0].toArray() for row in features_df.collect()])
    for cuts, column in zip(
        large_forests._compute_quantile_cuts(features_df, train.size, 32),
        values.T,
        strict=True,
    ):
        np.testing.assert_allclose(
            cuts, np.unique(np.quantile(column, np.arange(1, 32) / 32)), atol=1e-12
        )


def test_binary_labels_need_one_histogram_pass_per_level(monkeypatch):
    rng = np.random.default_rng(3)
    input_sizes = []
    original_bincount = np.bincount
    bins = rng.integers(0, 8, (400, 3), np.uint8)
    y = rng.integers(0, 2, 400).astype(float)

    def spy_on_bincount(indices, *args, **kwargs):
        input_sizes.append(len(indices))
        return original_bincount(indices, *args, **kwargs)

    monkeypatch.setattr(np, "bincount", spy_on_bincount)
    subtree = grow_subtree(
        bins, y, 0.5 + y, rng, n_candidates=3, min_leaf=10, max_depth=1
    )
    assert len(subtree) == 3 and input_sizes.count(bins.size) == 1
