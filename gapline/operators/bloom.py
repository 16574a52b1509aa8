"""A size-bounded Bloom filter, built and probed using only DataFrame functions.

When one side of a join is too large to broadcast, the filter drops nearly all unmatched rows at scan time, before
any shuffle. Each key maps to a single 64-bit word and a bit pattern from a precomputed table (Putze,
Sanders and Singler, 2007), so a probe takes two array lookups.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.operators.joins import MAX_BROADCAST_BYTES
from gapline.session import materialize

# Gives a false positive rate of about 0.5%.
BYTES_PER_KEY = 2

_BITS_SET_PER_KEY = 6
_PATTERN_BITS = 12
_WORDS_PER_CHUNK = 4096


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A blocked Bloom filter. ``bits`` is one materialized row: an array of ``n_words`` longs, then the patterns."""

    bits: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
    ) -> BloomFilter:
        """Build a filter from the rows of ``keys_df``, which is scanned twice.

        Uses at most ``max_bytes``, plus 32 KiB for the patterns. Exceeding capacity raises the false positive rate.
        """
        n_words = max(
            1, min(math.ceil(keys_df.count() * BYTES_PER_KEY / 8), max_bytes // 8)
        )
        spark, row_id = keys_df.sparkSession, F.col("id")
        word_index, pattern_index = _place(F.xxhash64(*keys_df.columns), n_words)
        masks_df = (
            keys_df.select(
                word_index.alias("index"), _pattern(pattern_index).alias("mask")
            )
            .union(spark.range(n_words).select(row_id, F.lit(0)))
            .union(
                spark.range(2**_PATTERN_BITS).select(
                    n_words + row_id, _pattern(row_id.cast("int"))
                )
            )
        )
        words_df = masks_df.groupBy("index").agg(F.bit_or("mask").alias("word"))
        chunk_id = F.floor(F.col("index") / _WORDS_PER_CHUNK).alias("stretch")
        chunks_df = words_df.groupBy(chunk_id).agg(
            _collect_ordered("index", "word").alias("words")
        )
        return cls(
            materialize(
                chunks_df.agg(
                    F.flatten(_collect_ordered("stretch", "words")).alias("bits")
                )
            ),
            n_words,
        )

    def might_contain(self, *key_cols: Column | str) -> Column:
        """Test membership, with rare false positives. Never NULL. Column types must match the original keys."""
        bits, (word_index, pattern_index) = self.bits.scalar(), _place(
            F.xxhash64(*key_cols), self.n_words
        )
        missing_bits = F.bitwise_not(F.get(bits, word_index)).bitwiseAND(
            F.get(bits, self.n_words + pattern_index)
        )
        return missing_bits.eqNullSafe(0)


def _place(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return the word index and pattern index for a key hash."""
    return F.pmod(key_hash, F.lit(n_words)).cast("int"), F.shiftrightunsigned(
        key_hash, 64 - _PATTERN_BITS
    ).cast("int")


def _pattern(pattern_index: Column) -> Column:
    positions = (
        F.shiftright(F.xxhash64(pattern_index), 6 * i).bitwiseAND(63)
        for i in range(_BITS_SET_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
