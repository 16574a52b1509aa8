"""Tests for repeated byte string removal and suffix sorting, compared with brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapline.llm import queries
from gapline.llm.repeats import remove_repeats
from gapline.llm.suffix_array import prefix_free_parse, sorted_suffixes
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[start : start + length])
        for text in encoded
        for start in range(len(text) - length + 1)
    )
    for text in encoded:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)], kept_bytes


def assert_matches_brute_force(docs, rows, length, **options):
    result = remove_repeats(docs, length, **options).collect()
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result
    ]
    expected = [
        (*row, *output)
        for row, output in zip(
            rows, brute_force_remove_repeats([text for _, text in rows], length)
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)
    return result


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(min_size=1, max_size=30), min_size=4, max_size=4),
    st.lists(st.integers(0, 3), min_size=1),
)
def test_suffix_array_matches_naive_sort(parts, part_indices):
    text = b"".join(parts[index] for index in part_indices)
    suffix_array = sorted_suffixes(text, np.arange(len(text)), len(text))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefixes = [
        text[start : start + 6]
        for start in sorted_suffixes(text, np.arange(len(text)), 6)
    ]
    assert prefixes == sorted(prefixes)


def test_repetitive_text_yields_small_prefix_free_dictionary():
    passage = generate_text(1, 200).encode()
    dictionary, phrases, starts = prefix_free_parse(text := passage * 50)
    assert sum(map(len, dictionary)) < 2 * len(passage)
    assert all(
        text.startswith(dictionary[phrase], start)
        for phrase, start in zip(phrases, starts)
    )
    suffixes = sorted(
        {
            phrase[start:]
            for phrase in dictionary[:-1]
            for start in range(len(phrase) - 4)
        }
    )
    assert not any(
        next_suffix.startswith(suffix)
        for suffix, next_suffix in zip(suffixes, suffixes[1:])
    )


def test_query_matches_brute_force_on_sample_data(sample, sample_texts):
    expected = [
        (
            id_,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (id_, text), (spans, deduped) in zip(
            sample_texts.items(), brute_force_remove_repeats(sample_texts.values(), 200)
        )
    ]
    assert sort_rows(
        queries.repeated_passages(sample.spark, sample.root).collect()
    ) == sort_rows(expected)


def test_handles_length_threshold_overlaps_and_text_boundaries(spark):
    ascii_text = generate_text(1, 400).encode("ascii", "ignore").decode()
    at_min = ascii_text[:200]
    below_min = ascii_text[300:499]
    passage = ascii_text[600:900]
    long_text = generate_text(2, 15_000)
    texts = [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        passage,
        passage[:150],
        passage[150:],
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "c" * 70_000,
        "de " * 90 + "fgh " * 90,
        long_text,
        long_text[28_000:31_000],
        "é" * 101,
    ]
    rows = list(enumerate(texts))
    result = assert_matches_brute_force(documents(spark, rows), rows, 200)
    spans = {row.doc_id: list(map(tuple, row.removed_spans)) for row in result}
    assert [spans[id_] for id_ in (0, 2, 4, 7, 8)] == [
        [(1, 201)],
        [],
        [],
        [],
        [(0, 201)],
    ]


@pytest.mark.parametrize(("length", "shard_bytes"), [(200, 2000), (37, 300)])
def test_skewed_anchors_are_split_without_missing_repeats(spark, length, shard_bytes):
    line = generate_text(1, 22)
    passage = generate_text(2, 70)
    rows = [
        (
            n,
            f"{generate_text(n % 50 + 10, 12)} {line} {generate_text(n + 100, 9)} {replace_words(passage, n % 3, n)}",
        )
        for n in range(120)
    ]
    assert_matches_brute_force(
        documents(spark, rows), rows, length, shard_bytes=shard_bytes
    )


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    result = assert_matches_brute_force(odd_docs, make_edge_case_rows(), 200)
    assert all(row.start == row.spans == row["a.b"] == "mine" for row in result)


def test_handles_empty_input(no_docs):
    assert remove_repeats(no_docs).collect() == []
