"""Word shingles and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and likewise for the maximum. Using both halves the number of permutations a signature needs.
The fraction of matching values is still an unbiased estimate of the similarity, with slightly lower variance,
since the minimum and maximum of one permutation are never the same element.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512


def shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles of ``n_words`` words.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than ``n_words``
    words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(n_words, len(words))):
        shingles = (
            shingles[:-1] ^ shingles[:-1] >> np.uint64(32)
        ) * _MULTIPLIER + word_hashes[offset:]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes signatures of ``2 * n_permutations`` values and LSH band sizes for a similarity ``threshold``.

    Uses the largest band size for which a pair exactly at the threshold shares no band with probability at
    most ``max_miss``. This false negative rate drops sharply for more similar pairs.
    """

    threshold: float = 0.8
    n_permutations: int = 256
    max_miss: float = 1e-5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("A similarity threshold must be above 0 and at most 1")

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return 2 * self.n_permutations

    @cached_property
    def band_size(self) -> int:
        """The number of values in a band."""
        sizes = range(1, self.n_values + 1)
        meets_recall = [
            (1 - self.threshold**size) ** (self.n_values // size) <= self.max_miss
            for size in sizes
        ]
        return max(
            (size for size, is_valid in zip(sizes, meets_recall) if is_valid), default=1
        )

    @property
    def n_bands(self) -> int:
        """The number of bands in a signature."""
        return self.n_values // self.band_size

    @property
    def min_agreement(self) -> float:
        """The six-sigma lower bound on the number of matching signature values for a pair at the threshold."""
        expected = self.n_values * self.threshold
        return expected - 6 * math.sqrt(expected * (1 - self.threshold))

    def extremes(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima followed by the maxima, computed in a single pass."""
        values = (shingles * _MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        minima = np.full(self.n_permutations, 2**32 - 1, np.uint32)
        maxima = np.zeros(self.n_permutations, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = np.multiply.outer(
                values[start : start + _SHINGLES_PER_BATCH], self._factors
            )
            minima = np.minimum(minima, permuted.min(axis=0))
            maxima = np.maximum(maxima, permuted.max(axis=0))
        return np.concatenate([minima, maxima])

    def signature(self, shingles: np.ndarray) -> bytes:
        """Hash each minimum and maximum to one byte. Collisions (1 in 256) cause no false negatives."""
        return (
            (self.extremes(shingles) * np.uint32(0x9E3779B1) >> np.uint32(24))
            .astype(np.uint8)
            .tobytes()
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two shingle sets meets the threshold, using exact arithmetic."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return self._ratio.denominator * n_shared >= self._ratio.numerator * (
            len(left) + len(right) - n_shared
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def _factors(self) -> np.ndarray:
        """Random odd multipliers. Multiplying by an odd number permutes the 32-bit integers."""
        rng = np.random.default_rng(self.seed)
        return rng.integers(
            2**32, size=self.n_permutations, dtype=np.uint32
        ) | np.uint32(1)
