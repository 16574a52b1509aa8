"""A double-array trie (Aoe, 1989) for vectorized matching of equal-length phrases at all positions of a text.

State ``s`` has a transition on code ``c`` if and only if ``check[base[s] + c] == s``, and that slot is the child.
Each transition is therefore two array lookups, which NumPy vectorizes over millions of positions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gapline.llm.chunks import find_run_starts

ROOT = 0
UNKNOWN = -1


class DoubleArrayTrie(NamedTuple):
    """The ``base`` and ``check`` arrays and each phrase's ``accepting`` state, all stored as int32."""

    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray) -> DoubleArrayTrie:
        """Build a trie from a matrix with one row of zero-based word codes per phrase."""
        n_codes = int(phrases.max()) + 1
        occupied = 1 << ROOT
        base, check, states = (
            np.zeros(1, np.int64),
            np.full(1, UNKNOWN),
            np.full(len(phrases), ROOT),
        )
        for codes in phrases.T:
            parents, labels = np.divmod(np.unique(states * n_codes + codes), n_codes)
            starts = find_run_starts(parents)
            sibling_groups = sorted(
                zip(parents[starts], np.split(labels, starts[1:])),
                key=lambda pair: -len(pair[1]),
            )
            for parent, children in sibling_groups:
                slot, occupied = _first_fit((children - children[0]).tolist(), occupied)
                base[parent] = slot - children[0]
            pad_width = (0, occupied.bit_length() - len(base))
            base, check = np.pad(base, pad_width), np.pad(
                check, pad_width, constant_values=UNKNOWN
            )
            check[base[parents] + labels] = parents
            states = base[states] + codes
        # Out-of-bounds lookups are clipped to the root slot or this trailing sentinel, and neither is a valid child.
        return cls(
            *(
                array.astype(np.int32)
                for array in (base, np.append(check, UNKNOWN), states)
            )
        )

    def first_codes(self) -> np.ndarray:
        """Return the word codes that start a phrase."""
        return np.flatnonzero(self.check == ROOT) - self.base[ROOT]

    def match(
        self,
        get_codes: Callable[[np.ndarray], np.ndarray],
        starts: np.ndarray,
        n_words: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` where a phrase matches, and their accepting states. All phrases are ``n_words`` long.

        ``get_codes`` maps text positions to word codes, returning ``UNKNOWN`` for out-of-vocabulary words.
        """
        states = np.full(len(starts), ROOT, np.int32)
        for level in range(n_words):
            slots = self.base.take(states) + get_codes(starts + level)
            matched = np.flatnonzero(self.check.take(slots, mode="clip") == states)
            starts = starts.take(matched)
            states = slots.take(matched)
        return starts, states

    def counts(self, states: np.ndarray) -> np.ndarray:
        """Count the occurrences of each phrase's accepting state in ``states``."""
        return np.bincount(states, minlength=len(self.base))[self.accepting]

    def phrase_numbers(self, states: np.ndarray) -> np.ndarray:
        """Map accepting states to the row indices of their phrases."""
        state_to_phrase = np.empty(len(self.base), np.int64)
        state_to_phrase[self.accepting] = np.arange(len(self.accepting))
        return state_to_phrase[states]


def _first_fit(offsets: list[int], occupied: int) -> tuple[int, int]:
    """Allocate ``offsets`` at the first slot where all are free. Return the slot and the updated bitset."""
    blocked = pattern = 0
    for offset in offsets:
        blocked |= occupied >> offset
        pattern |= 1 << offset
    slot = (blocked ^ (blocked + 1)).bit_length() - 1
    return slot, occupied | pattern << slot
