"""Gradient boosting with early stopping, for training sets where fitting and discarding extra rounds is too expensive.

Bin edges, splits and step sizes match MLlib, which supports neither early-stopping patience nor warm starts.

Binned events stay in their partitions and are not shuffled between rounds. Each tree level takes one aggregation of
per-node histograms, whose size depends on the config rather than the number of events. Only the smaller of two siblings
is aggregated, since the other's histogram can be derived by subtraction from the parent's. A training set that takes
fewer bytes than these histograms is merged into one partition up front, and each tree is then grown in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gapline.config import ModelConfig
from gapline.features.names import DIRECTION
from gapline.ml.bins import pack_bins, to_bins, unpack_bins
from gapline.ml.branches import NODE_DTYPE, find_leaf_indices
from gapline.ml.preprocess import FEATURES_COL
from gapline.operators.reshape import create_small_dataframe
from gapline.session import checkpoint_root

# Maximum number of training events to merge into a single partition.
_MAX_GATHERED_EVENTS = 2**15

# Tasks apply pending trees on the fly until this many accumulate, then the cached scores are updated.
_ROUNDS_PER_UPDATE = 10

# Checkpointing rewrites all events, and only serves to limit recomputation after an executor is lost.
_ROUNDS_PER_CHECKPOINT = 100

# Maximum number of partial histograms merged by any one process.
_FAN_IN = 8

# MLlib samples this many events to compute bin edges, or the number of bins squared if that is larger.
_MIN_EVENTS_FOR_EDGES = 10_000

_TREE_SCHEMA = "round int, nodes binary"

# The events of one partition: bins, labels, holdout mask and current scores.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Counts for all bins, and totals for the non-empty bins only.
PackedHistogram = tuple[np.ndarray, np.ndarray]

# The nodes that replace a leaf, and the event counts of the children that may be split further.
LeafExpansion = tuple[np.ndarray, Sequence[float]]


@dataclass(frozen=True, eq=False)
class LargeBoostedPredictor:
    """An additive ensemble of ``trees``, with the training loss per round. A classifier predicts P(label = 1)."""

    trees: Sequence[np.ndarray]
    cuts: list[list[float]]
    is_classifier: bool
    fit_losses: list[float]
    name: str = "boosted"

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add prediction column ``output`` to ``df``, which must contain the feature vector."""
        trees = self.trees
        cuts = self.cuts
        is_classifier = self.is_classifier

        def predict_batch(vectors: pa.Array) -> pa.Array:
            scores = _add_tree_predictions(
                np.zeros(len(vectors)), trees, to_bins(vectors, cuts)
            )
            return pa.array((1 + np.tanh(scores)) / 2 if is_classifier else scores)

        return df.withColumn(
            output, F.arrow_udf(predict_batch, "double")(vector_to_array(FEATURES_COL))
        )

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write the model to a new ``folder`` and return the metadata required by ``load``."""
        create_small_dataframe(
            spark, enumerate(tree.tobytes() for tree in self.trees), _TREE_SCHEMA
        ).write.parquet(folder)
        return {
            "cuts": self.cuts,
            "is_classifier": self.is_classifier,
            "fit_losses": self.fit_losses,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: Mapping[str, Any]
    ) -> LargeBoostedPredictor:
        """Load the model from ``folder`` and the metadata returned by ``save``."""
        rounds = sorted(spark.read.schema(_TREE_SCHEMA).parquet(folder).collect())
        return cls([np.frombuffer(nodes, NODE_DTYPE) for _, nodes in rounds], **saved)


def boost_until(
    should_stop: Callable[[list[float]], bool],
    df: DataFrame,
    label: str,
    holdout_condition: Column,
    n_train_rows: int,
    cuts: list[list[float]],
    config: ModelConfig,
) -> tuple[list[float], LargeBoostedPredictor]:
    """Train on the non-holdout rows until ``should_stop``, and return the per-round holdout losses and the model."""
    is_classifier = label == DIRECTION
    widths = np.array([len(edges) + 1 for edges in cuts])

    def to_block(events: Iterator[Row]) -> Iterator[Block]:
        if columns := list(zip(*events)):
            bins = np.asfortranarray(unpack_bins(columns[0], cuts))
            labels = np.array(columns[1], float)
            yield bins, 2 * labels - 1 if is_classifier else labels, np.array(
                columns[2]
            ), np.zeros(len(bins))

    checkpoint_root(df.sparkSession)
    blocks = df.select(pack_bins(cuts), label, holdout_condition).rdd.mapPartitions(
        to_block
    )
    blocks = _stored(
        _merge_blocks(blocks) if n_train_rows <= _MAX_GATHERED_EVENTS else blocks,
        [],
        is_checkpoint=True,
    )
    trees = []
    n_cached = 0
    fit_losses = []
    holdout_losses = []
    try:
        while True:
            tree, losses = _next_tree(
                blocks, trees[n_cached:], not trees, is_classifier, widths, config
            )
            if trees:
                fit_losses.append(losses[0])
                holdout_losses.append(losses[1])
                if should_stop(holdout_losses):
                    return holdout_losses, LargeBoostedPredictor(
                        trees, cuts, is_classifier, fit_losses
                    )
                tree["mean"] *= config.learning_rate
            trees.append(tree)
            is_checkpoint = len(trees) % _ROUNDS_PER_CHECKPOINT == 0
            if is_checkpoint or len(trees) - n_cached == _ROUNDS_PER_UPDATE:
                stale_blocks, blocks, n_cached = (
                    blocks,
                    _stored(blocks, trees[n_cached:], is_checkpoint),
                    len(trees),
                )
                stale_blocks.unpersist()
    finally:
        blocks.unpersist()


def compute_bin_edges(
    df: DataFrame, n_rows: int, config: ModelConfig
) -> list[list[float]]:
    """Compute approximately equal-frequency bin edges for each feature, at midpoints between adjacent values."""
    n_bins = config.boosting_bins

    def compute_feature_edges(group: pa.Table) -> pa.Table:
        distinct, counts = np.unique(group["value"].to_numpy(), return_counts=True)
        edges = midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
        if len(distinct) > n_bins:
            edges, target = [], (stride := len(group) / n_bins)
            for midpoint, (count_before, count_after) in zip(
                midpoints, pairwise(counts.cumsum().tolist())
            ):
                if abs(count_before - target) < abs(count_after - target):
                    edges.append(midpoint)
                    target += stride
        return pa.table(
            {
                "input": group["input"][:1],
                "edges": pa.array([edges], pa.list_(pa.float64())),
            }
        )

    fraction = min(1.0, max(n_bins**2, _MIN_EVENTS_FOR_EDGES) / n_rows)
    values_df = df.sample(fraction, config.seed).select(
        F.posexplode(vector_to_array(FEATURES_COL)).alias("input", "value")
    )
    edges_df = values_df.groupBy("input").applyInArrow(
        compute_feature_edges, "input int, edges array<double>"
    )
    return [edges for _, edges in sorted(edges_df.collect())]


def _merge_blocks(blocks: RDD[Block]) -> RDD[Block]:
    """Concatenate ``blocks`` into a single block, preserving partition order."""

    def merge(indexed_blocks: Iterator[tuple[int, Block]]) -> Iterator[Block]:
        bins, *other_arrays = map(
            np.concatenate, zip(*_sort_by_partition_index(indexed_blocks))
        )
        yield np.asfortranarray(bins), *other_arrays

    return _with_partition_index(blocks).repartition(1).mapPartitions(merge)


def _stored(
    blocks: RDD[Block], trees: Sequence[np.ndarray], is_checkpoint: bool
) -> RDD[Block]:
    """Add the predictions of ``trees`` to the scores, cache the result and optionally checkpoint to shared storage."""
    scored = blocks.map(
        lambda block: (*block[:3], _add_tree_predictions(block[3], trees, block[0]))
    )
    scored.persist(StorageLevel.MEMORY_AND_DISK)
    if is_checkpoint:
        scored.checkpoint()
    scored.count()
    return scored


def _next_tree(
    blocks: RDD[Block],
    newest: Sequence[np.ndarray],
    is_first: bool,
    is_classifier: bool,
    widths: np.ndarray,
    config: ModelConfig,
) -> tuple[np.ndarray, list[float]]:
    """Fit the next tree after ``newest``, and return it with the mean training and holdout losses before adding it."""
    min_leaf = config.boosting_min_leaf
    max_depth = config.boosting_depth

    def compute_residuals_and_losses(block: Block) -> tuple[np.ndarray, np.ndarray]:
        bins, labels, is_holdout, scores = block
        losses, gradients = _losses_and_gradients(
            labels, _add_tree_predictions(scores, newest, bins), is_classifier
        )
        loss_sums = np.array(
            [np.bincount(is_holdout, weights, 2) for weights in (None, losses)]
        )
        return labels if is_first else gradients, loss_sums

    def grow_tree_locally(block: Block) -> tuple[np.ndarray, list[float]]:
        (residuals, loss_sums), is_train = (
            compute_residuals_and_losses(block),
            ~block[2],
        )
        local_tree = _grow_residual_subtree(
            block[0].T.compress(is_train, 1).T,
            residuals[is_train],
            widths,
            min_leaf,
            max_depth,
        )
        return local_tree, (loss_sums[1] / loss_sums[0]).tolist()

    def compute_block_stats(block: Block) -> np.ndarray:
        leaf_ids = np.where(block[2], len(tree), find_leaf_indices(tree, block[0]))
        if depth:
            # Losses are only read at the root, so deeper levels need only the events in the nodes being aggregated.
            is_active = np.isin(leaf_ids, active_nodes)
            block, leaf_ids = (
                tuple(array.T.compress(is_active, -1).T for array in block),
                leaf_ids[is_active],
            )
        residuals, loss_sums = compute_residuals_and_losses(block)
        return np.hstack(
            [
                loss_sums,
                *_build_histograms(block[0], residuals, leaf_ids, active_nodes, widths),
            ]
        )

    if blocks.getNumPartitions() == 1:
        return blocks.map(grow_tree_locally).collect()[0]

    tree, active_nodes, siblings, depth = np.zeros(1, NODE_DTYPE), [0], {}, 0
    while True:
        loss_sums, histograms = np.hsplit(
            _aggregate_histograms(blocks, compute_block_stats), [2]
        )
        if not depth:
            mean_losses = (loss_sums[1] / loss_sums[0]).tolist()
        hist_by_node = dict(zip(active_nodes, np.hsplit(histograms, len(active_nodes))))
        hist_by_node |= {
            node: _subtract_histogram(parent_hist, hist_by_node[smaller])
            for smaller, (node, parent_hist) in siblings.items()
        }
        cumulative_hists = zip(
            hist_by_node,
            _accumulate_bins(np.array(list(hist_by_node.values())), widths),
        )
        tree, sizes = _expand_leaves(
            tree,
            {
                node: _split(hist, widths, min_leaf, depth < max_depth)
                for node, hist in cumulative_hists
            },
        )
        siblings, depth = {}, depth + 1
        for node, hist in hist_by_node.items():
            if left := int(tree["left"][node]):
                smaller, larger = sorted((left, left + 1), key=sizes.get)
                if sizes[larger] >= 2 * min_leaf:
                    siblings[smaller] = larger, hist
        if not (active_nodes := list(siblings)) or depth == max_depth:
            return tree, mean_losses


def _aggregate_histograms(
    blocks: RDD[Block], compute_stats: Callable[[Block], np.ndarray]
) -> np.ndarray:
    """Sum the per-block histograms. Unlike ``treeReduce``, this merges in a fixed order for deterministic results."""
    partials = _with_partition_index(
        blocks.map(lambda block: _pack_histogram(compute_stats(block)))
    )
    fan_in = _FAN_IN
    n_partitions = blocks.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials = partials.groupBy(
            lambda pair: pair[0] // fan_in, n_partitions
        ).mapValues(lambda group: _pack_histogram(_merge_histograms(group)))
    return _merge_histograms(partials.collect())


def _with_partition_index(rdd: RDD[Any]) -> RDD[tuple[int, Any]]:
    return rdd.mapPartitionsWithIndex(
        lambda index, partition: ((index, item) for item in partition)
    )


def _sort_by_partition_index(indexed_items: Iterable[tuple[int, Any]]) -> list[Any]:
    return [item for _, item in sorted(indexed_items, key=lambda pair: pair[0])]


def _pack_histogram(hist: np.ndarray) -> PackedHistogram:
    counts, totals = hist
    return counts.astype(np.min_scalar_type(int(counts.max()))), totals[counts > 0]


def _merge_histograms(
    indexed_hists: Iterable[tuple[int, PackedHistogram]],
) -> np.ndarray:
    partials = _sort_by_partition_index(indexed_hists)
    merged = np.zeros((2, len(partials[0][0])))
    for counts, totals in partials:
        merged[0] += counts
        merged[1][counts > 0] += totals
    return merged


def _subtract_histogram(parent_hist: np.ndarray, child_hist: np.ndarray) -> np.ndarray:
    """Subtract ``child_hist`` from ``parent_hist``, zeroing empty bins to remove floating-point error."""
    return (parent_hist - child_hist) * (parent_hist[0] > child_hist[0])


def _losses_and_gradients(
    labels: np.ndarray, scores: np.ndarray, is_classifier: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's loss and negative gradient. Classifiers use -1/1 labels and half the log odds as scores."""
    if is_classifier:
        return np.logaddexp(0, -2 * labels * scores), 2 * (labels - np.tanh(scores))
    return np.square(labels - scores), 2 * (labels - scores)


def _add_tree_predictions(
    scores: np.ndarray, trees: Sequence[np.ndarray], bins: np.ndarray
) -> np.ndarray:
    return sum(
        (tree["mean"].take(find_leaf_indices(tree, bins)) for tree in trees), scores
    )


def _build_histograms(
    bins: np.ndarray,
    residuals: np.ndarray,
    at: np.ndarray,
    nodes: list[int],
    widths: np.ndarray,
) -> np.ndarray:
    """Compute the count and residual sum per feature and bin for each of ``nodes``. ``at`` holds each event's node."""
    # Events in other nodes go to an extra last row, which is dropped.
    node_to_row = np.full(at.max(initial=max(nodes)) + 1, len(nodes))
    node_to_row[nodes] = range(len(nodes))
    # Pack counts and residuals into complex numbers to accumulate both in one pass.
    histograms = np.zeros((len(nodes) + 1, widths.sum()), complex)
    increments = 1 + 1j * residuals
    row_offsets = node_to_row[at] * widths.sum()
    for feature_bins, feature_offset in zip(bins.T, widths.cumsum() - widths):
        np.add.at(
            histograms.ravel()[feature_offset:], row_offsets + feature_bins, increments
        )
    return np.stack([histograms[:-1].real, histograms[:-1].imag], axis=1)


def _accumulate_bins(histograms: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Convert the output of ``_build_histograms`` to cumulative sums over each feature's bins, in place."""
    for width, end in zip(widths, widths.cumsum()):
        histograms[..., end - width : end] = histograms[..., end - width : end].cumsum(
            axis=-1
        )
    return histograms


def _split(
    cumulative_hist: np.ndarray, widths: np.ndarray, min_leaf: int, can_split: bool
) -> LeafExpansion:
    """Return the split node and two leaves that maximize variance reduction, or a single leaf if no split has gain."""
    (left_count, left_sum), (node_count, node_sum) = (
        cumulative_hist,
        cumulative_hist[:, -1],
    )
    is_valid = (
        (left_count >= min_leaf) & (left_count <= node_count - min_leaf) & can_split
    )
    gains = (
        np.square(left_sum * node_count - node_sum * left_count)
        * is_valid
        / np.maximum(left_count * (node_count - left_count), 1)
    )
    best = gains.argmax()
    ends = widths.cumsum()
    mean = node_sum / node_count
    if not gains[best] > 0:
        return np.array([(0, 0, 0, mean)], NODE_DTYPE), []
    feature = np.searchsorted(ends, best, "right")
    sizes = [left_count[best], node_count - left_count[best]]
    leaves = [
        (0, 0, 0, child_sum / size)
        for child_sum, size in zip((left_sum[best], node_sum - left_sum[best]), sizes)
    ]
    return (
        np.array(
            [(feature, best - ends[feature] + widths[feature], 1, mean), *leaves],
            NODE_DTYPE,
        ),
        sizes,
    )


def _grow_residual_subtree(
    bins: np.ndarray,
    residuals: np.ndarray,
    widths: np.ndarray,
    min_leaf: int,
    max_depth: int,
) -> np.ndarray:
    subtree, nodes = np.zeros(1, NODE_DTYPE), [0]
    for _ in range(max(max_depth, 1)):
        histograms = _build_histograms(
            bins, residuals, find_leaf_indices(subtree, bins), list(nodes), widths
        )
        cumulative_hists = zip(nodes, _accumulate_bins(histograms, widths))
        subtree, nodes = _expand_leaves(
            subtree,
            {
                node: _split(hist, widths, min_leaf, max_depth > 0)
                for node, hist in cumulative_hists
            },
        )
        if not nodes:
            break
    return subtree


def _expand_leaves(
    tree: np.ndarray, expansions: Mapping[int, LeafExpansion]
) -> tuple[np.ndarray, dict[int, float]]:
    """Return ``tree`` with ``expansions`` applied, and the event count of each new leaf that may be split further."""
    sizes = {}
    for node, (subtree, child_sizes) in sorted(expansions.items()):
        sizes.update(enumerate(child_sizes, start=len(tree)))
        reindexed = subtree.copy()
        reindexed["left"][subtree["left"] > 0] += len(tree) - 1
        tree = np.concatenate([tree, reindexed[1:]])
        tree[node] = reindexed[0]
    return tree, sizes
