"""Byte-pair encoding (BPE) merges, using a segment tree over the byte positions of each piece of text.

Each leaf stores the rank of the pair starting at its position, and each internal node stores the minimum
rank in its subtree, leftmost on ties. The root therefore identifies the next merge, which updates only three
leaves: those of the two merged tokens and of the preceding token. A piece of n bytes always costs O(n log n).
Pieces of similar length are batched and merged with vectorized NumPy operations, one tree per piece. When
a batch is too small, as is typical for very long pieces, its pieces are merged individually.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa

_NO_TOKEN = 2**31 - 1
_POSITIONS_PER_BATCH = 2**16
# One vectorized step over any number of trees takes about as long as this many scalar merges.
_MIN_VECTORIZED_TREES = 10


class PairRanks:
    """Lookup table from a pair of adjacent tokens to the rank of their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = sorted(
            (ranks[token[:split]] << 31 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = map(np.array, zip(*pairs, (2**62, _NO_TOKEN)))
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or a sentinel above all ranks for pairs that cannot be merged."""
        pair_keys = left << 31 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_TOKEN
        )

    def of_one(self, left: int, right: int) -> int:
        """Return the rank of a single pair, or ``_NO_TOKEN`` if it cannot be merged."""
        return self._by_pair.get(left << 31 | right, _NO_TOKEN)

    @cached_property
    def _by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


class MinTrees:
    """A batch of equal-sized segment trees, each tracking the leftmost minimum of its leaves."""

    def __init__(self, leaves: np.ndarray) -> None:
        """Build one tree per row of ``leaves``, whose width must be a power of two."""
        n_trees, self._width = leaves.shape
        self._height = self._width.bit_length() - 1
        self._levels = np.arange(self._height + 1)[:, None]
        # Pack the value into the high bits and the position into the low bits, so ties go to the leftmost leaf.
        nodes = np.empty((n_trees, 2 * self._width), np.int64)
        nodes[:, self._width :] = leaves << self._height | np.arange(self._width)
        for level in reversed(range(self._height)):
            children = nodes[:, 2 << level : 4 << level]
            nodes[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def minimum(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum value and its leftmost position for each given tree."""
        roots = self._nodes[tree_ids * (2 * self._width) + 1]
        return roots >> self._height, roots & (self._width - 1)

    def update(
        self, tree_ids: np.ndarray, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Set one leaf in each given tree and recompute its ancestors."""
        path = ((positions + self._width) >> self._levels) + tree_ids * (
            2 * self._width
        )
        leaf_and_siblings = np.concatenate(
            [[values << self._height | positions], self._nodes[path[:-1] ^ 1]]
        )
        self._nodes[path] = np.minimum.accumulate(leaf_and_siblings)


class MinTree(MinTrees):
    """A single segment tree, queried and updated with Python integers."""

    def __init__(self, leaves: np.ndarray) -> None:
        super().__init__(leaves[None])
        self._integers = self._nodes.data

    def least(self) -> tuple[int, int]:
        """Return the minimum value and its leftmost position."""
        return divmod(self._integers[1], self._width)

    def set(self, position: int, value: int) -> None:
        """Set one leaf and recompute its ancestors, stopping at the first unchanged node."""
        nodes = self._integers
        node = position + self._width
        packed_min = value << self._height | position
        while node and nodes[node] != packed_min:
            nodes[node] = packed_min
            if (sibling := nodes[node ^ 1]) < packed_min:
                packed_min = sibling
            node >>= 1


def merge_pieces(pieces: list[bytes], pair_ranks: PairRanks) -> pa.ListArray:
    """Tokenize each piece by repeatedly merging its lowest-ranked pair until no merge is possible."""
    if not pieces:
        return pa.array([], pa.list_(pa.int32()))
    sizes = np.fromiter(map(len, pieces), int, len(pieces))
    tokens = pair_ranks.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    starts = sizes.cumsum() - sizes
    # Pad both ends so that every token has two neighbours.
    widths = 2 ** np.ceil(np.log2(sizes + 2)).astype(int)
    order, merged = [], []
    for width in np.unique(widths).tolist():
        piece_indices = np.flatnonzero(widths == width)
        offsets = np.arange(width) - 1
        batch_size = max(1, _POSITIONS_PER_BATCH // width)
        for batch in np.split(
            piece_indices, range(batch_size, len(piece_indices), batch_size)
        ):
            in_bounds = (offsets >= 0) & (offsets < sizes[batch, None])
            rows = np.where(
                in_bounds,
                tokens.take(starts[batch, None] + offsets, mode="clip"),
                _NO_TOKEN,
            )
            if len(rows) >= _MIN_VECTORIZED_TREES:
                _merge_rows(rows, pair_ranks)
            else:
                for row in rows:
                    _merge_row(row, pair_ranks)
            valid = rows != _NO_TOKEN
            merged.append(
                pa.ListArray.from_arrays(
                    np.r_[0, valid.sum(axis=1).cumsum()], rows[valid].astype(np.int32)
                )
            )
            order.append(batch)
    return pa.concat_arrays(merged).take(np.concatenate(order).argsort())


def _merge_rows(rows: np.ndarray, pair_ranks: PairRanks) -> None:
    """Merge each row of tokens in place. A merged token stays at the position of its first byte."""
    n_rows, width = rows.shape
    trees = MinTrees(pair_ranks.of(rows, np.roll(rows, -1, axis=1)))
    tokens = rows.reshape(-1)
    active_rows = np.arange(n_rows)
    prev_index = np.arange(rows.size) - 1
    next_index = np.arange(rows.size) + 1
    while True:
        rank, position = trees.minimum(active_rows)
        can_merge = rank != _NO_TOKEN
        active_rows = active_rows[can_merge]
        rank = rank[can_merge]
        if not len(active_rows):
            return
        row_start = active_rows * width
        left = row_start + position[can_merge]
        predecessor = prev_index[left]
        right = next_index[left]
        successor = next_index[right]
        tokens[left], tokens[right] = rank, _NO_TOKEN
        next_index[left], prev_index[successor] = successor, left
        trees.update(active_rows, right - row_start, _NO_TOKEN)
        trees.update(
            active_rows, left - row_start, pair_ranks.of(rank, tokens[successor])
        )
        trees.update(
            active_rows,
            predecessor - row_start,
            pair_ranks.of(tokens[predecessor], rank),
        )


def _merge_row(row: np.ndarray, pair_ranks: PairRanks) -> None:
    """Merge a single row of tokens in place. Scalar version of ``_merge_rows``."""
    tree = MinTree(pair_ranks.of(row, np.roll(row, -1)))
    tokens = row.data
    prev_index = np.arange(-1, len(row)).data
    next_index = np.arange(1, len(row) + 1).data
    while True:
        rank, left = tree.least()
        if rank == _NO_TOKEN:
            return
        predecessor = prev_index[left]
        right = next_index[left]
        successor = next_index[right]
        tokens[left], tokens[right] = rank, _NO_TOKEN
        next_index[left], prev_index[successor] = successor, left
        tree.set(right, _NO_TOKEN)
        tree.set(predecessor, pair_ranks.of_one(tokens[predecessor], rank))
        tree.set(left, pair_ranks.of_one(rank, tokens[successor]))
