"""Exact counts of all frequent phrases, computed level by level as in Apriori (Agrawal and Srikant, 1994).

Candidates of each length are stored in size-bounded double-array tries, which are broadcast. A single
pass over the corpus then matches all word positions against the tries and counts the accepting states.

The same pass generates the next level's candidates. A longer phrase can be frequent only where two candidates
overlap in all but one word. Each text chunk emits partial counts of its overlaps, and a phrase that reaches the
minimum support becomes a candidate. No frequent phrase is missed, and no other text is shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.llm.buckets import (
    PACKED_PAIRS_SCHEMA,
    estimate_bucket_count,
    assign_buckets,
    pack_pairs,
    per_bucket,
    unpack_pairs,
)
from gapline.llm.chunks import batch_by_size, find_run_starts, split_into_chunks
from gapline.llm.double_array import UNKNOWN, DoubleArrayTrie
from gapline.llm.frames import limit_arrow_batch_bytes, saved
from gapline.operators.reshape import create_small_dataframe, union_by_name

# Phrases never cross a segment boundary. These bytes delimit segments; spaces and tabs delimit words.
_SEGMENT_DELIMITER = re.compile(rb"[.,;:!?\x0A-\x0D]")
_IN_WORD, _BETWEEN_WORDS, _BETWEEN_PIECES = range(3)
_BYTE_CLASSES = bytes(
    (
        _BETWEEN_PIECES
        if _SEGMENT_DELIMITER.match(bytes([byte]))
        else _BETWEEN_WORDS if byte in b" \t" else _IN_WORD
    )
    for byte in range(256)
)

_CHUNK_BYTES = 4 * 2**20
_TRIE_SCHEMA = "lang string, phrases array<binary>, alphabet binary, base binary, check binary, accepting binary"
_BROADCAST_COLUMNS = ("alphabet", *DoubleArrayTrie._fields)
_BROADCAST_OVERHEAD_BYTES = 2**16

# The upper 32 bits of an aggregation key hold a candidate id. The lower 32 bits hold either the id of the
# candidate starting one word later, when counting an extension, or this sentinel, when counting the candidate itself.
_NO_EXTENSION_ID = 2**32 - 1

# Word ids are assigned by frequency tier, each tier this many times as frequent as the previous one. Most extension
# keys then contain nearby ids, so the shuffle data compresses well regardless of vocabulary size.
_TIER_RATIO = 100.0


@dataclass(frozen=True)
class CountConfig:
    """Settings for counting phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    The other two settings never affect the result. Each trie holds about ``trie_bytes`` of phrases. A level whose
    tries exceed ``max_broadcast_bytes`` in total falls back to shuffle-based counting.
    """

    max_words: int = 3
    min_count: int = 10
    trie_bytes: int = 2**19
    max_broadcast_bytes: int = 256 * 2**20

    def __post_init__(self) -> None:
        if self.max_words < 1 or self.min_count < 1:
            raise ValueError(
                "A frequent phrase needs at least one word and one occurrence"
            )


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, each flagged with whether the next word is in the same segment."""

    values: pa.Array
    continues: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Tokenize ``texts``, lowercasing ASCII letters."""
        text = b"\n".join([*texts, b""]).lower()
        byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
        in_word = byte_classes == _IN_WORD
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        buffers = (
            np.append(0, np.cumsum(ends - starts)),
            np.frombuffer(text, np.uint8)[in_word],
        )
        values = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        continues = np.ones(len(starts) + 1, bool)
        continues[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _BETWEEN_PIECES))
        ] = False
        return cls(values, continues[1:])

    def starts(self, n_words: int) -> np.ndarray:
        """Return the start positions of all ``n_words``-word phrases that fit within one segment."""
        starts = np.arange(len(self.values))
        for offset in range(n_words - 1):
            starts = starts[self.continues[offset:].take(starts)]
        return starts


def count_frequent_phrases(
    texts: DataFrame, config: CountConfig = CountConfig()
) -> DataFrame:
    """Return the ``count`` of each frequent ``phrase`` per ``lang``, given non-NULL ``lang`` and binary ``text``.

    Phrases are space-joined words, and overlapping occurrences are all counted. The empty phrase acts as a
    wildcard, so its count is the total number of words.
    """
    limit_arrow_batch_bytes(texts.sparkSession)
    texts, n_buckets = texts.select("lang", "text"), estimate_bucket_count(texts)
    level_counts = [saved(_shuffled_counts(texts, 1, config))]
    candidates = (
        level_counts[0]
        .filter(F.col("phrase") != "")
        .withColumn("tier", F.floor(F.log(_TIER_RATIO, "count")))
    )
    for n_words in range(1, config.max_words + 1):
        tries = saved(_tries(candidates, config))
        broadcast_bytes = (
            sum(F.length(name).cast("long") for name in _BROADCAST_COLUMNS)
            + _BROADCAST_OVERHEAD_BYTES
        )
        if (
            tries.agg(F.sum(broadcast_bytes)).first()[0] or 0
        ) > config.max_broadcast_bytes:
            break
        counts, candidates = _count_level(
            texts, tries, _LevelContext(n_words, n_buckets, config)
        )
        if n_words > 1:
            level_counts.append(counts)
    fallback_levels = range(len(level_counts) + 1, config.max_words + 1)
    return saved(
        union_by_name(
            [
                *level_counts,
                *(
                    _shuffled_counts(texts, n_words, config)
                    for n_words in fallback_levels
                ),
            ]
        )
    )


class _LevelContext(NamedTuple):
    """Parameters sent to the tasks of one counting pass alongside the tries."""

    n_words: int
    n_buckets: int
    config: CountConfig


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], n_bytes: int = _CHUNK_BYTES
) -> Iterator[dict[str, list[bytes]]]:
    """Yield a partition's texts or phrases by language in chunks of about ``n_bytes``, never splitting a segment."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    split_rows = (
        (lang, fragment)
        for lang, text in rows
        for fragment in split_into_chunks(text, _SEGMENT_DELIMITER)
    )
    for chunk in batch_by_size(split_rows, lambda row: len(row[1]), n_bytes):
        by_lang = defaultdict(list)
        for lang, fragment in chunk:
            by_lang[lang].append(fragment)
        yield by_lang
    # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation in each one.
    pa.default_memory_pool().release_unused()


def _shuffled_counts(texts: DataFrame, n_words: int, config: CountConfig) -> DataFrame:
    """Count the frequent phrases of one length with a shuffle aggregation, which needs no candidate set."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in (
            (lang, TokenizedTexts.of(lang_texts))
            for chunk in _iter_chunks(batches)
            for lang, lang_texts in chunk.items()
        ):
            starts, space = words.starts(n_words), pa.scalar(b" ", pa.large_binary())
            phrases = pc.binary_join_element_wise(
                *(words.values.take(starts + n) for n in range(n_words)), space
            )
            distinct, counts = pc.value_counts(phrases).flatten()
            columns = {
                "lang": pa.repeat(lang, len(counts)),
                "phrase": distinct.cast(pa.binary()),
                "count": counts,
            }
            yield pa.record_batch(columns)
            if n_words == 1:
                yield pa.record_batch(
                    {"lang": [lang], "phrase": [b""], "count": [len(starts)]}
                )

    partial_counts = texts.mapInArrow(
        count_chunks, "lang string, phrase binary, count long"
    )
    counts = partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counts.filter(F.col("count") >= config.min_count).withColumn(
        "phrase", F.col("phrase").cast("string")
    )


def _tries(candidates: DataFrame, config: CountConfig) -> DataFrame:
    """Build the tries, one per row. Each holds a range of one language's candidates, sorted by ``tier`` and phrase."""

    def build_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, config.trie_bytes):
            for lang, phrases in chunk.items():
                codes: dict[bytes, int] = {}
                encoded = [
                    [codes.setdefault(word, len(codes)) for word in phrase.split(b" ")]
                    for phrase in phrases
                ]
                arrays = (
                    part.tobytes() for part in DoubleArrayTrie.build(np.array(encoded))
                )
                broadcast_fields = dict(
                    zip(_BROADCAST_COLUMNS, (b" ".join(codes), *arrays))
                )
                yield pa.RecordBatch.from_pylist(
                    [{"lang": lang, "phrases": phrases, **broadcast_fields}]
                )

    phrases = candidates.select("lang", "tier", F.col("phrase").cast("binary"))
    sorted_phrases = (
        phrases.repartitionByRange(*phrases.columns)
        .sortWithinPartitions(*phrases.columns)
        .drop("tier")
    )
    return sorted_phrases.mapInArrow(build_tries, _TRIE_SCHEMA).withColumn(
        "trie", F.monotonically_increasing_id()
    )


def _count_level(
    texts: DataFrame, tries: DataFrame, level: _LevelContext
) -> tuple[DataFrame, DataFrame]:
    """Return counts of the frequent multi-word phrases in size-checked ``tries``, and the next level's candidates."""
    spark = texts.sparkSession
    broadcasts_by_lang = defaultdict(list)
    id_offsets = []
    n_phrases = 0
    for row in tries.select(
        "trie", "lang", F.size("phrases").alias("size"), *_BROADCAST_COLUMNS
    ).toLocalIterator():
        broadcasts_by_lang[row.lang].append(
            spark.sparkContext.broadcast(
                (n_phrases, *(bytes(row[name]) for name in _BROADCAST_COLUMNS))
            )
        )
        id_offsets.append((row.trie, n_phrases))
        n_phrases += row.size

    def sum_bucket(rows: pa.Table) -> pa.Table:
        keys, counts = unpack_pairs(rows)
        order = np.argsort(keys)
        run_starts = find_run_starts(keys[order])
        totals = pa.table(
            {
                "key": keys[order[run_starts]],
                "count": np.add.reduceat(counts[order], run_starts),
            }
        )
        return totals.filter(pc.greater_equal(totals["count"], level.config.min_count))

    try:
        partial_counts = texts.mapInArrow(
            partial(_count_partition_phrases, dict(broadcasts_by_lang), level),
            PACKED_PAIRS_SCHEMA,
        )
        totals = saved(per_bucket(partial_counts, sum_bucket, "key long, count long"))
    finally:
        for broadcasts in broadcasts_by_lang.values():
            for broadcast in broadcasts:
                broadcast.destroy()

    tries_with_offsets = tries.join(
        F.broadcast(create_small_dataframe(spark, id_offsets, "trie long, first long")),
        "trie",
    )
    exploded = tries_with_offsets.select(
        "lang", "first", F.posexplode("phrases").alias("row", "phrase")
    )
    phrase_lookup = exploded.select(
        (F.col("first") + F.col("row")).alias("number"),
        "lang",
        F.col("phrase").cast("string"),
    )
    key_columns = {
        "number": F.shiftright("key", 32),
        "next": F.col("key").bitwiseAND(_NO_EXTENSION_ID),
    }
    phrase_counts = totals.withColumns(key_columns).join(phrase_lookup, "number")
    last_words = phrase_lookup.select(
        F.col("number").alias("next"),
        F.substring_index("phrase", " ", -1).alias("last_word"),
    )
    extensions = phrase_counts.filter(F.col("next") != _NO_EXTENSION_ID).join(
        last_words, "next"
    )
    next_candidates = extensions.select(
        "lang",
        F.lit(0).alias("tier"),
        F.concat_ws(" ", "phrase", "last_word").alias("phrase"),
    )
    return (
        phrase_counts.filter(F.col("next") == _NO_EXTENSION_ID).select(
            "lang", "phrase", "count"
        ),
        next_candidates,
    )


class _PhraseMatcher:
    """Matches text against all tries of one language.

    Words are looked up once in the tries' combined, sorted vocabulary, and positions are sorted by word. The tries
    of a tier hold sorted phrase ranges, so they partition the positions regardless of how many tries there are.
    """

    def __init__(self, shipped: Sequence[Broadcast]) -> None:
        self._first_numbers, alphabets, *arrays = zip(
            *(broadcast.value for broadcast in shipped)
        )
        self._tries = [
            DoubleArrayTrie(*(np.frombuffer(part, np.int32) for part in parts))
            for parts in zip(*arrays)
        ]
        trie_words = pc.split_pattern(pa.array(alphabets, pa.large_binary()), b" ")
        distinct_words = trie_words.values.unique()
        self._vocabulary = distinct_words.take(pc.sort_indices(distinct_words))
        ids = pc.index_in(trie_words.values, self._vocabulary).to_numpy()
        self._alphabets = np.split(ids, trie_words.offsets.to_numpy()[1:-1])

    def tally(
        self, words: TokenizedTexts, level: _LevelContext
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield keys and partial counts for the candidates and, except at the last level, their one-word extensions."""
        ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        starts = words.starts(level.n_words)
        candidate_ids = np.full(len(ids), UNKNOWN)
        first_ids, starts = np.divmod(
            np.sort(ids[starts].astype(np.int64) << 32 | starts), 2**32
        )
        codes = np.full(len(self._vocabulary) + 1, UNKNOWN, np.int32)
        for id_offset, alphabet, trie in zip(
            self._first_numbers, self._alphabets, self._tries
        ):
            trie_first_ids = alphabet[trie.first_codes()]
            trie_starts = starts[
                slice(
                    *first_ids.searchsorted(
                        [trie_first_ids.min(), trie_first_ids.max() + 1]
                    )
                )
            ]
            codes[alphabet] = np.arange(len(alphabet))
            match_starts, states = trie.match(
                lambda positions: codes.take(ids.take(positions)),
                trie_starts,
                level.n_words,
            )
            codes[alphabet] = UNKNOWN
            candidate_ids[match_starts] = id_offset + trie.phrase_numbers(states)
            # Unigrams were already counted before their tries were built.
            if level.n_words > 1:
                counts = trie.counts(states)
                yield (
                    id_offset + np.flatnonzero(counts)
                ) << 32 | _NO_EXTENSION_ID, counts[counts > 0]
        if level.n_words < level.config.max_words:
            current_ids = candidate_ids[:-1]
            next_ids = candidate_ids[1:]
            overlap = (
                (current_ids != UNKNOWN) & (next_ids != UNKNOWN) & words.continues[:-1]
            )
            extension_keys, extension_counts = np.unique(
                current_ids[overlap] << 32 | next_ids[overlap], return_counts=True
            )
            yield extension_keys, np.minimum(extension_counts, level.config.min_count)


def _count_partition_phrases(
    shipped: dict[str, list[Broadcast]],
    level: _LevelContext,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matchers: dict[str, _PhraseMatcher] = {}
    for chunk in _iter_chunks(batches):
        langs = sorted(chunk.keys() & shipped.keys())
        matchers |= {
            lang: _PhraseMatcher(shipped[lang])
            for lang in langs
            if lang not in matchers
        }
        if partial_counts := [
            part
            for lang in langs
            for part in matchers[lang].tally(TokenizedTexts.of(chunk[lang]), level)
        ]:
            keys, counts = map(np.concatenate, zip(*partial_counts))
            yield pack_pairs(assign_buckets(keys, level.n_buckets), keys, counts)
