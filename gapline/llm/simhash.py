"""SimHash fingerprints of word windows and multi-index search over them, as native column expressions.

A fingerprint bit (Charikar, 2002) is set if a weighted majority of the word hashes have that bit set.
The 64 weighted counters are packed several per long and stored as prefix sums over the text, so the
fingerprint of a window of any length takes one subtraction and a few bitwise operations per long.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

BITS = 64

# Words are weighted by length, capped at this value. Short words are the most frequent and least informative.
_MAX_WORD_WEIGHT = 6


@dataclass(frozen=True)
class PackedCounterLayout:
    """The bit-packing layout of the 64 counters for texts of up to ``max_words`` words.

    Lane ``n`` counts every ``width``-th hash bit starting at bit ``n``, each in a field of ``width``
    bits. The top two bits of a field are reserved: one for a comparison result, one for the long's sign.
    """

    max_words: int

    @property
    def width(self) -> int:
        """The field width in bits, which is also the number of lanes."""
        return 16 if self.max_words * _MAX_WORD_WEIGHT < 2**14 else 32

    def running_totals(self, word: Column, cumulative_window: WindowSpec) -> Column:
        """Return a struct of the weight and lane sums up to the current word. Expects one row per word."""
        weight = F.least(F.length(word), F.lit(_MAX_WORD_WEIGHT)).cast("long")
        word_hash = F.xxhash64(word)
        lanes = [
            F.shiftrightunsigned(word_hash, lane).bitwiseAND(self._ones) * weight
            for lane in range(self.width)
        ]
        return self._struct(
            [F.sum(value).over(cumulative_window) for value in (weight, *lanes)]
        )

    def table(self, running_totals: Column) -> Column:
        """Aggregate a text's ``running_totals`` into a prefix sum array, where entry n covers the first n words."""
        zero_totals = self._struct([F.lit(0).cast("long")] * (self.width + 1))
        return F.concat(
            F.array(zero_totals), F.sort_array(F.collect_list(running_totals))
        )

    def fingerprint(self, start_totals: Column, end_totals: Column) -> Column:
        """Compute the SimHash of the words between two entries of a ``table``."""
        weight, *lanes = (
            end_totals[f"total{index}"] - start_totals[f"total{index}"]
            for index in range(self.width + 1)
        )
        # Adding the bias carries into the reserved bit if and only if the count exceeds half the weight.
        bias = (2 ** (self.width - 2) - 1 - F.shiftright(weight, 1)) * self._ones
        majority_bits = (
            F.shiftright(counts + bias, self.width - 2).bitwiseAND(self._ones)
            for counts in lanes
        )
        shifted_bits = (
            F.shiftleft(bits, lane) for lane, bits in enumerate(majority_bits)
        )
        return reduce(lambda acc, bits: acc.bitwiseOR(bits), shifted_bits)

    @staticmethod
    def _struct(totals: Sequence[Column]) -> Column:
        """Build a struct of non-nullable fields. Without null checks, fingerprint code is small enough to compile."""
        return F.struct(
            *(
                F.coalesce(total, F.lit(0)).alias(f"total{index}")
                for index, total in enumerate(totals)
            )
        )

    @property
    def _ones(self) -> int:
        return sum(1 << bit for bit in range(0, BITS, self.width))


@dataclass(frozen=True)
class HammingBlocks:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // n_blocks`` bits in at
    least one block, so one of a fingerprint's ``keys`` is always among the other's ``nearby_keys``.
    """

    radius: int
    n_blocks: int

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.n_blocks <= BITS:
            raise ValueError(
                f"The radius must not be negative, and there must be 2 to {BITS} blocks"
            )

    @property
    def n_keys(self) -> int:
        """An exclusive upper bound on key values."""
        return self.n_blocks << self._block_bits

    def keys(self, fingerprint: Column) -> Column:
        """Return an array with one long per block, encoding the block's index and bits."""
        return F.array(
            *(self._key(fingerprint, block) for block in range(self.n_blocks))
        )

    def nearby_keys(self, fingerprint: Column) -> Column:
        """Return an array of all keys within ``radius // n_blocks`` bit flips of one of the fingerprint's blocks."""

        def build_probe_keys(block: int) -> Column:
            flip_masks = F.from_json(F.lit(str(self._flips(block))), "array<bigint>")
            return F.transform(
                flip_masks, lambda mask: self._key(fingerprint, block).bitwiseXOR(mask)
            )

        return F.concat(*map(build_probe_keys, range(self.n_blocks)))

    @property
    def _spans(self) -> Sequence[tuple[int, int]]:
        return list(
            pairwise(
                BITS * block // self.n_blocks for block in range(self.n_blocks + 1)
            )
        )

    def _key(self, fingerprint: Column, block: int) -> Column:
        low, high = self._spans[block]
        bits = F.shiftrightunsigned(fingerprint, low).bitwiseAND(2 ** (high - low) - 1)
        return bits.bitwiseOR(block << self._block_bits)

    @property
    def _block_bits(self) -> int:
        return -(-BITS // self.n_blocks)

    def _flips(self, block: int) -> list[int]:
        low, high = self._spans[block]
        bit_masks = [1 << bit for bit in range(high - low)]
        return [
            sum(bits)
            for n in range(self.radius // self.n_blocks + 1)
            for bits in combinations(bit_masks, n)
        ]
