"""A ternary search tree (Bentley and Sedgewick, 1997) over sequences of integer ids.

Each node represents one distinct prefix. Its ``equal`` link points to the prefixes that are one id longer,
which form a binary search tree through their ``lower`` and ``higher`` links. All operations are iterative,
so sequence length is not bounded by the recursion limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

ROOT = 0

# No link points to the root, so its index can serve as the sentinel for a missing link.
_NO_LINK = ROOT


class TernaryTree:
    """A prefix tree over sorted, distinct sequences. ``ends`` holds the terminal node of each sequence."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.ids: list[int | None] = [None]
        self.lower = [_NO_LINK]
        self.equal = [_NO_LINK]
        self.higher = [_NO_LINK]
        self.ends = [ROOT] * len(sequences)
        for index in median_order(len(sequences)):
            self.ends[index] = self._insert(sequences[index])

    def descend(self) -> Iterator[tuple[int, int]]:
        """Yield (node, parent) for every non-root node, parents first. The parent is the prefix one id shorter."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != _NO_LINK:
                yield node, parent
                stack += [
                    (self.higher[node], parent),
                    (self.equal[node], node),
                    (self.lower[node], parent),
                ]

    def _insert(self, sequence: Sequence[int]) -> int:
        node = ROOT
        for id_ in sequence:
            links = self.equal
            while (child := links[node]) != _NO_LINK and self.ids[child] != id_:
                node = child
                links = self.lower if id_ < self.ids[child] else self.higher
            if child == _NO_LINK:
                child = links[node] = len(self.ids)
                self.ids.append(id_)
                for link_array in (self.lower, self.equal, self.higher):
                    link_array.append(_NO_LINK)
            node = child
        return node


def median_order(n: int) -> Iterator[int]:
    """Yield the indices below ``n``, each range's midpoint before its halves. This insertion order balances the tree."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]
