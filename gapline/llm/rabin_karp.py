"""Rabin-Karp rolling hashes over fixed-length word windows.

A window's hash is a polynomial in its word hashes, modulo a prime. With prefix sums of the terms, each
window costs one subtraction and one multiplication, regardless of its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from gapline.llm.chunks import split_into_chunks

# The three largest primes below 2^32, so that no product overflows, and an arbitrary base for each.
PRIMES = (4294967291, 4294967279, 4294967231)
BASES = (2654435761, 2246822519, 3266489917)

_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_WINDOWS_PER_CHUNK = 2**14


class WindowHashes(NamedTuple):
    """96 hash bits per window: two residues packed into a fingerprint, and a third for bucket assignment."""

    fingerprints: np.ndarray
    routes: np.ndarray


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split ``text`` on ASCII whitespace, yielding one list of words per chunk."""
    return (chunk.split() for chunk in split_into_chunks(text, _WHITE_SPACE))


class RabinKarp:
    """Hashes sliding windows of ``window_words`` words."""

    def __init__(self, window_words: int) -> None:
        self.window_words = window_words
        self._primes = np.array(PRIMES, np.uint64)[:, None]
        self._powers = self._powers_of(BASES)
        self._inverse_powers = self._powers_of(
            tuple(pow(base, -1, prime) for base, prime in zip(BASES, PRIMES))
        )

    def hashes(self, text: bytes) -> Iterator[WindowHashes]:
        """Yield the hashes of all windows of ``text`` in order, in chunks of up to ``_WINDOWS_PER_CHUNK``."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(iter_word_chunks(text))),
            np.uint64,
        )
        window_words = self.window_words
        primes = self._primes
        for start in range(0, len(word_hashes) - window_words + 1, _WINDOWS_PER_CHUNK):
            chunk = word_hashes[start : start + _WINDOWS_PER_CHUNK + window_words - 1]
            prefix_sums = np.zeros((len(primes), len(chunk) + 1), np.uint64)
            np.cumsum(
                chunk % primes * self._powers[:, : len(chunk)] % primes,
                axis=1,
                out=prefix_sums[:, 1:],
            )
            window_sums = (
                prefix_sums[:, window_words:] - prefix_sums[:, :-window_words]
            ) % primes
            high, low, bucket_hashes = (
                window_sums * self._inverse_powers[:, : window_sums.shape[1]] % primes
            )
            yield WindowHashes(
                (high << np.uint64(32) | low).view(np.int64),
                bucket_hashes.astype(np.int64),
            )

    def _powers_of(self, bases: tuple[int, ...]) -> np.ndarray:
        powers = np.ones_like(self._primes)
        step = np.array(bases, np.uint64)[:, None]
        while powers.shape[1] < _WINDOWS_PER_CHUNK + self.window_words:
            powers = np.hstack([powers, powers * step % self._primes])
            step = step * step % self._primes
        return powers
