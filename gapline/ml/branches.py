"""Grow and traverse the regression subtree for one cell of binned events."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

# Events whose feature ``input`` exceeds ``bin`` go to the right child at ``left + 1``. Leaves have ``left == 0``.
NODE_DTYPE = np.dtype(
    [("input", "<u2"), ("bin", "<u2"), ("left", "<i4"), ("mean", "<f8")]
)

_TRAVERSAL_STEPS_PER_PASS = 6

# (nodes, candidate features per node, bins per feature). A slot is a flattened (node, candidate, bin) index.
HistogramShape = tuple[int, int, int]

# Sparse histogram: the non-empty slots, and their event counts, weighted label sums and weight sums.
Histogram = tuple[np.ndarray, list[np.ndarray]]


def grow_subtree(
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
    *,
    n_candidates: int,
    min_leaf: int,
    max_depth: int,
) -> np.ndarray:
    """Grow a subtree in level order. Each split maximizes variance reduction over ``n_candidates`` random features."""
    n_features = bins.shape[1]
    n_bins = int(bins.max()) + 1
    flat_bins = bins.ravel()
    weighted_labels = weights * labels
    build_histogram = _make_histogram_builder(labels, weights)
    event_ids = np.arange(len(bins))
    node_ids = np.zeros(len(bins), np.intp)
    levels, level_width, n_nodes = [], 1, 0
    while level_width:
        levels.append(level := np.zeros(level_width, NODE_DTYPE))
        n_nodes += level_width
        node_stats = (
            np.bincount(node_ids),
            np.bincount(node_ids, weighted_labels.take(event_ids)),
            np.bincount(node_ids, weights.take(event_ids)),
        )
        level["mean"] = node_stats[1] / node_stats[2]
        is_splittable = node_stats[0] >= 2 * min_leaf
        (nodes,) = is_splittable.nonzero()
        if len(levels) > max_depth or not len(nodes):
            break
        event_ids, node_ids = _filter_events_by_node(is_splittable, event_ids, node_ids)

        candidates = rng.random((len(nodes), n_features)).argsort()[:, :n_candidates]
        slots = candidates.T.take(node_ids, axis=1)
        slots += event_ids * n_features
        np.add(
            flat_bins.take(slots),
            (np.arange(n_candidates) * n_bins)[:, None],
            out=slots,
        )
        shape = len(nodes), n_candidates, n_bins
        gains = _compute_split_gains(
            *build_histogram(slots, event_ids, node_ids, shape),
            [stat.take(nodes) for stat in node_stats],
            shape,
            min_leaf,
        )
        rows = np.arange(len(nodes))
        best_splits = gains.argmax(axis=1)
        best_candidates, thresholds = np.divmod(best_splits, n_bins)
        features = candidates[rows, best_candidates]
        is_split = gains[rows, best_splits] > 0

        parents = nodes[is_split]
        features = features[is_split]
        thresholds = thresholds[is_split]
        level["input"][parents], level["bin"][parents], level_width = (
            features,
            thresholds,
            2 * len(parents),
        )
        level["left"][parents] = n_nodes + np.arange(0, level_width, 2)
        event_ids, node_ids = _filter_events_by_node(is_split, event_ids, node_ids)
        node_ids = 2 * node_ids + (
            flat_bins.take(event_ids * n_features + features.take(node_ids))
            > thresholds.take(node_ids)
        )
    return np.concatenate(levels, dtype=NODE_DTYPE)


def find_leaf_indices(subtree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf node reached by each row of ``bins``."""
    order, row_stride, feature_stride = (
        ("F", 1, len(bins)) if bins.flags.f_contiguous else ("C", bins.shape[1], 1)
    )
    flat_bins = bins.ravel(order)
    feature_offsets = subtree["input"].astype(np.intp) * feature_stride
    is_leaf = subtree["left"] == 0
    # Leaves point to themselves, so events that reach one need not be filtered out after every step.
    left = np.where(is_leaf, np.arange(len(subtree)), subtree["left"])
    thresholds = np.where(is_leaf, np.iinfo(NODE_DTYPE["bin"]).max, subtree["bin"])
    leaf_ids = np.zeros(len(bins), np.intp)
    event_ids = np.arange(len(bins))
    node_ids = np.zeros(len(bins), np.intp)
    while len(event_ids):
        row_offsets = event_ids * row_stride
        for _ in range(_TRAVERSAL_STEPS_PER_PASS):
            node_ids = left.take(node_ids) + (
                flat_bins.take(row_offsets + feature_offsets.take(node_ids))
                > thresholds.take(node_ids)
            )
        leaf_ids[event_ids] = node_ids
        (active_indices,) = (~is_leaf.take(node_ids)).nonzero()
        event_ids = event_ids.take(active_indices)
        node_ids = node_ids.take(active_indices)
    return leaf_ids


def _filter_events_by_node(
    node_mask: np.ndarray, event_ids: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the events in the nodes selected by ``node_mask``, and their node IDs reindexed within that selection."""
    if node_mask.all():
        return event_ids, node_ids
    (selected_indices,) = node_mask.take(node_ids).nonzero()
    return event_ids.take(selected_indices), (node_mask.cumsum() - 1).take(
        node_ids.take(selected_indices)
    )


def _make_histogram_builder(
    labels: np.ndarray, weights: np.ndarray
) -> Callable[..., Histogram]:
    """Return a per-node histogram builder. Binary labels with one weight per class use a count-only fast path."""
    is_positive = labels > labels.min()
    is_weighted = (weights != 1).any()
    class_rows = [labels.argmin(), labels.argmax()]
    weighted_labels = weights * labels

    def build_binary_histogram(
        slots: np.ndarray,
        event_ids: np.ndarray,
        node_ids: np.ndarray,
        shape: HistogramShape,
    ) -> Histogram:
        n_slots = math.prod(shape)
        slots += (
            node_ids * (shape[1] * shape[2]) + is_positive.take(event_ids) * n_slots
        )
        counts = np.bincount(slots.ravel(), minlength=2 * n_slots).reshape(2, n_slots)
        (nonempty_slots,) = (counts[0] + counts[1] > 0).nonzero()
        n_neg, n_pos = counts.take(nonempty_slots, axis=1)
        return nonempty_slots, [
            n_neg + n_pos,
            *(
                n_neg * values[class_rows[0]] + n_pos * values[class_rows[1]]
                for values in (weighted_labels, weights)
            ),
        ]

    def build_general_histogram(
        slots: np.ndarray,
        event_ids: np.ndarray,
        node_ids: np.ndarray,
        shape: HistogramShape,
    ) -> Histogram:
        def sum_by_slot(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                slots.ravel(), np.tile(values.take(event_ids), len(slots))
            ).take(nonempty_slots)

        slots += node_ids * (shape[1] * shape[2])
        counts = np.bincount(slots.ravel())
        (nonempty_slots,) = (counts > 0).nonzero()
        counts = counts.take(nonempty_slots)
        return nonempty_slots, [
            counts,
            sum_by_slot(weighted_labels),
            sum_by_slot(weights) if is_weighted else counts.astype(float),
        ]

    is_binary = all(
        (
            values
            == np.where(is_positive, values[class_rows[1]], values[class_rows[0]])
        ).all()
        for values in (labels, weights)
    )
    return build_binary_histogram if is_binary else build_general_histogram


def _compute_split_gains(
    nonempty_slots: np.ndarray,
    slot_stats: list[np.ndarray],
    node_stats: list[np.ndarray],
    shape: HistogramShape,
    min_leaf: int,
) -> np.ndarray:
    """Return each candidate split's gain up to a per-node factor, or 0 if a child has fewer than ``min_leaf`` events.

    Only ``nonempty_slots`` are evaluated: most bins of a deep node are empty and give the same split as the previous bin.
    """
    segment_ids = nonempty_slots // shape[2]
    node_ids, (segment_ends,) = (
        segment_ids // shape[1],
        (segment_ids[1:] != segment_ids[:-1]).nonzero(),
    )
    # Subtract each candidate's total at the start of the next one, so a single cumulative sum covers all candidates.
    for values, totals in zip(slot_stats, node_stats):
        values[segment_ends + 1] -= totals.repeat(shape[1])[:-1]
    left_count = slot_stats[0].cumsum()
    (valid_splits,) = (
        (left_count >= min_leaf)
        & (left_count <= (node_stats[0] - min_leaf).take(node_ids))
    ).nonzero()
    node_ids, gains = node_ids.take(valid_splits), np.zeros(math.prod(shape))
    left_sum, left_weight = (
        values.cumsum().take(valid_splits) for values in slot_stats[1:]
    )
    node_sum, node_weight = (totals.take(node_ids) for totals in node_stats[1:])
    gains[nonempty_slots.take(valid_splits)] = np.square(
        left_sum * node_weight - node_sum * left_weight
    ) / (left_weight * (node_weight - left_weight))
    return gains.reshape(shape[0], -1)
