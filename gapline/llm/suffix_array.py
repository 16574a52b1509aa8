"""Suffix arrays of highly repetitive text by prefix-free parsing (Boucher, Gagie, Kuhnle, Manzini et al., 2019).

A trigger is a short window whose rolling hash matches a chosen value. A phrase extends from one trigger
through the next, so no phrase suffix longer than a trigger is a proper prefix of another. Two suffixes
of the text can therefore be ordered by their phrase suffixes, with ties broken by the phrases that
follow. Only the dictionary of distinct phrases and the much shorter parse need
to be suffix-sorted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_TRIGGER_BYTES = 4
# On average, one window in 2 ** _TRIGGER_BITS is a trigger.
_TRIGGER_BITS = 4


class PrefixFreeParse(NamedTuple):
    """A text parsed into overlapping phrases: the distinct phrases, and each occurrence's id and start offset."""

    dictionary: list[bytes]
    phrases: np.ndarray
    starts: np.ndarray


def rolling_hashes(text: bytes, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of every window of ``width`` bytes. ``width`` must be a power of two."""
    hashes = (np.frombuffer(text, np.uint8) + np.uint64(1)).astype(
        np.uint64, copy=False
    ) * np.uint64(_BASE)
    for half_width in (2**power for power in range(width.bit_length() - 1)):
        hashes = (
            hashes[:-half_width] * np.uint64(pow(_BASE, half_width, 2**64))
            + hashes[half_width:]
        )
    return hashes


def prefix_free_parse(text: bytes) -> PrefixFreeParse:
    """Split a text into phrases at its triggers. Adjacent phrases share the trigger between them."""
    is_trigger = (
        rolling_hashes(text, _TRIGGER_BYTES) >> np.uint64(64 - _TRIGGER_BITS) == 0
    )
    starts = [0, *(np.flatnonzero(is_trigger[1:]) + 1).tolist()]
    phrase_to_id: dict[bytes, int] = {}
    phrase_ids = [
        phrase_to_id.setdefault(
            text[start : next_start + _TRIGGER_BYTES], len(phrase_to_id)
        )
        for start, next_start in zip(starts, [*starts[1:], len(text)])
    ]
    return PrefixFreeParse(list(phrase_to_id), np.array(phrase_ids), np.array(starts))


def suffix_ranks(symbols: np.ndarray, sizes: np.ndarray, depth: int) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings by prefix doubling.

    Suffixes stop at string boundaries. Equal suffixes share a rank, as may those whose first ``depth`` symbols match.
    """
    suffix_lengths = sizes.cumsum().repeat(sizes) - np.arange(len(symbols))
    ranks, step = symbols.astype(np.int64) + 1, 1
    while step < min(depth, sizes.max()):
        if ranks.max() >= 2**31:
            ranks = np.unique(ranks, return_inverse=True)[1] + 1
        ranks = ranks << int(ranks.max()).bit_length() | np.roll(ranks, -step) * (
            suffix_lengths > step
        )
        step *= 2
    return np.unique(ranks, return_inverse=True)[1]


def sorted_suffixes(text: bytes, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``positions`` by the suffixes that start there. Order is only guaranteed for the first ``depth`` bytes."""
    dictionary, phrase_ids, starts = prefix_free_parse(text)
    sizes = np.fromiter(map(len, dictionary), int, len(dictionary))
    dictionary_offsets = (sizes.cumsum() - sizes)[phrase_ids]
    dictionary_ranks = suffix_ranks(
        np.frombuffer(b"".join(dictionary), np.uint8), sizes, depth
    )
    parse_ranks = suffix_ranks(
        dictionary_ranks[dictionary_offsets], np.array([len(phrase_ids)]), depth
    )

    parse_indices = starts.searchsorted(positions, side="right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        dictionary_offsets[parse_indices] + positions - starts[parse_indices]
    ]
    next_parse_ranks = np.append(parse_ranks[1:] + 1, 0)[parse_indices]
    return positions[
        np.argsort(phrase_suffix_ranks * (len(phrase_ids) + 1) + next_parse_ranks)
    ]
