"""Tests for word window deduplication, compared with a brute-force index of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from gapline.llm import queries
from gapline.llm.buckets import pack_pairs, unpack_pairs
from gapline.llm.rabin_karp import BASES, PRIMES, RabinKarp
from gapline.llm.substrings import (
    bucketed_windows,
    merge_windows,
    remove_repeated_windows,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def brute_force_deduplicate_substrings(rows, length):
    """Yield the id, word count, removed spans and remaining text for each row."""
    tokenized = [
        (id_, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for id_, text in rows
    ]
    min_id_by_window = {}
    for id_, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - length + 1):
            min_id_by_window.setdefault(" ".join(words[start : start + length]), id_)
    for id_, words in tokenized:
        mask = ["-"] * len(words)
        for start in range(len(words) - length + 1 if id_ is not None else 0):
            if min_id_by_window[" ".join(words[start : start + length])] < id_:
                mask[start : start + length] = "x" * length
        spans = [match.span() for match in re.finditer("x+", "".join(mask))]
        yield id_, len(words), spans, " ".join(
            word for word, flag in zip(words, mask) if flag == "-"
        )


def outcome(docs, length):
    result = remove_repeated_windows(docs, length).select(
        "doc_id", "n_words", "removed_words", "kept_text"
    )
    return sort_rows(
        (id_, n, list(map(tuple, spans)), kept_text)
        for id_, n, spans, kept_text in result.collect()
    )


@pytest.mark.parametrize(("length", "n_partitions"), [(1, 3), (7, 1), (7, 9)])
def test_deduplication_matches_brute_force_on_random_texts(spark, length, n_partitions):
    rng = random.Random(length)
    texts = [
        "".join(
            rng.choice("abé") + rng.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(n)
        )
        for n in range(90)
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    assert outcome(
        documents(spark, rows).repartition(n_partitions), length
    ) == sort_rows(brute_force_deduplicate_substrings(rows, length))


def test_query_matches_brute_force_on_sample_data(sample, sample_texts):
    expected = [
        (
            id_,
            n_words,
            sum(end - start for start, end in spans),
            hashlib.sha256(kept_text.encode()).hexdigest(),
        )
        for id_, n_words, spans, kept_text in brute_force_deduplicate_substrings(
            sample_texts.items(), 50
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert sort_rows(
        queries.repeated_windows(sample.spark, sample.root).collect()
    ) == sort_rows(expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_docs):
    long_text = generate_text(1, 170_000)
    extra_rows = [
        (1, generate_text(9007, 60)),
        (9999, generate_text(9008, 60)),
        (9998, generate_text(9011, 60)),
        (9997, "a b\x1fc"),
    ]
    rows = [
        *make_edge_case_rows(),
        *extra_rows,
        (2, long_text[900_000:1_100_000]),
        (3, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS hashes", "2 AS remains", "3 AS kept_text"
    )
    assert outcome(docs, 50) == sort_rows(brute_force_deduplicate_substrings(rows, 50))
    assert remove_repeated_windows(docs.limit(2)).select(
        "hashes", "remains", "id"
    ).first() == (1, 2, "mine")
    assert remove_repeated_windows(no_docs).collect() == []


def test_rolling_hash_matches_direct_polynomial_hash():
    words = generate_text(1, 20_000).encode().split()
    fingerprints, bucket_keys = map(
        np.concatenate, zip(*RabinKarp(50).hashes(b" ".join(words)))
    )
    assert len(bucket_keys) == len(words) - 49
    for start in (0, 1, 16_383, 16_384, len(bucket_keys) - 1):
        terms = list(enumerate(map(xxh3_64_intdigest, words[start : start + 50])))
        high, low, bucket_key = (
            sum(word * base**n for n, word in terms) % prime
            for base, prime in zip(BASES, PRIMES)
        )
        assert (int(fingerprints[start]) % 2**64, bucket_keys[start]) == (
            high << 32 | low,
            bucket_key,
        )


def test_frequent_passage_does_not_skew_buckets():
    batch = pa.record_batch(
        {
            "id": range(3000),
            "text": [generate_text(1, 50).encode()] * 2999 + [b"la " * 9000],
        }
    )
    (packed,) = bucketed_windows(50, 100, iter([batch]))
    bucket_sizes = {
        row["bucket"]: len(row["pairs"]) // 16 for row in packed.to_pylist()
    }
    assert sum(size for bucket, size in bucket_sizes.items() if bucket < 100) == 2
    assert (
        sum(bucket_sizes.values()) == 3000
        and max(bucket_sizes.values()) <= 1.2 * 3000 / 100
    )


def test_merges_overlapping_and_adjacent_windows():
    assert merge_windows(np.array([0, 1, 6, 12, 40]), 5) == [
        (0, 11),
        (12, 17),
        (40, 45),
    ]


def test_packed_pairs_round_trip_grouped_by_bucket():
    keys = np.array([-(2**63), 5, 2**63 - 1])
    values = np.array([1, -2, 3])
    packed = pa.Table.from_batches(
        [pack_pairs(np.array([70_000, 4, 70_000]), keys, values)]
    )
    assert packed["bucket"].to_pylist() == [4, 70_000]
    assert [column.tolist() for column in unpack_pairs(packed)] == [
        [5, -(2**63), 2**63 - 1],
        [-2, 1, 3],
    ]
    assert pack_pairs(keys[:0], keys[:0], values[:0]).num_rows == 0
