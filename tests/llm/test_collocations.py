"""Tests for collocation mining against a brute-force count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapline.llm import collocations, phrase_counts, queries
from gapline.llm.buckets import unpack_pairs
from gapline.llm.collocations import CollocationConfig, mine_collocations, score_phrases
from gapline.llm.double_array import DoubleArrayTrie
from gapline.llm.phrase_counts import CountConfig
from gapline.llm.tables import read_table
from gapline.operators.reshape import create_small_dataframe
from tests.llm.corpora import make_edge_case_rows, sort_rows, with_conflicting_columns


def brute_force_collocations(rows, config=CollocationConfig()):
    counts = defaultdict(Counter)
    sizes = range(1, config.counting.max_words + 1)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in sizes:
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    for lang, freqs in counts.items():
        n_words = sum(count for phrase, count in freqs.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freqs.items()
            if len(phrase) > 1 and count >= config.counting.min_count
        }
        subphrases = [
            (phrase[start : start + size], phrase)
            for phrase in candidates
            for size in sizes
            for start in range(len(phrase))
        ]
        fragments = {
            part
            for part, phrase in subphrases
            if part != phrase
            and 100 * freqs[phrase] >= config.fragment_percent * freqs[part]
        }
        scored_rows = []
        for phrase in candidates - fragments:
            freq, splits = freqs[phrase], [
                (k, freqs[phrase[:k]], freqs[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (10**6 * freq * freq // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored_rows.append((" ".join(phrase), freq, left, right, n_words, score))
        scored_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored_rows[: config.top], 1)
        )


def make_texts_df(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


def make_random_rows():
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "￿",
        "new york",
        "rio de janeiro",
        "la la la la",
        "x y",
        "z\x00",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]
    texts = (
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n))
        for n in range(120)
    )
    return [
        (rng.choice(["en", "de", "", "und", None]), f"{text} rare{i}")
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("config", "shuffled_lengths"),
    [
        (CollocationConfig(), [1]),
        (
            CollocationConfig(
                CountConfig(max_words=4, min_count=3, trie_bytes=900),
                fragment_percent=80,
                top=25,
            ),
            [1],
        ),
        (CollocationConfig(CountConfig(max_broadcast_bytes=0)), [1, 2, 3]),
    ],
    ids=["defaults", "many-tries", "beyond-the-broadcast-limit"],
)
def test_random_texts_match_brute_force(spark, monkeypatch, config, shuffled_lengths):
    recorded_lengths = []
    shuffled_counts = phrase_counts._shuffled_counts
    monkeypatch.setattr(
        phrase_counts,
        "_shuffled_counts",
        lambda *args: recorded_lengths.append(args[1]) or shuffled_counts(*args),
    )
    expected = list(brute_force_collocations(make_random_rows(), config))
    assert len(expected) > 60
    assert sort_rows(
        mine_collocations(make_texts_df(spark, make_random_rows()), config).collect()
    ) == sort_rows(expected)
    assert recorded_lengths == shuffled_lengths


def test_sample_matches_brute_force(sample):
    rows = (
        read_table(sample.spark, sample.root, "documents")
        .select("lang", "text")
        .collect()
    )
    assert sort_rows(
        queries.phrase_collocations(sample.spark, sample.root).collect()
    ) == sort_rows(brute_force_collocations(rows))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, text) for _, text in make_edge_case_rows()] + [
        ("xx", "..."),
        ("yy", "a. " * 20),
    ]
    rows += [("en", "Same row")] * 10 + [
        ("en", "on and " * 400_000),
        ("en", f"{'w' * 50_000} x. " * 30),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows)).selectExpr(
        "*", "1 AS phrase", "2 AS count", "3 AS rank"
    )
    assert sort_rows(mine_collocations(docs).collect()) == sort_rows(
        brute_force_collocations(rows)
    )
    assert mine_collocations(make_texts_df(spark, [])).collect() == []


def test_first_pass_shuffles_only_candidates_and_frequent_words_get_adjacent_ids(
    spark, monkeypatch
):
    shuffle_inputs = []
    per_bucket = phrase_counts.per_bucket

    def per_bucket_spy(packed, *args):
        shuffle_inputs.append(packed.toArrow())
        return per_bucket(packed, *args)

    monkeypatch.setattr(phrase_counts, "per_bucket", per_bucket_spy)
    words = [f"w{i:03}" for i in range(600)]
    rows = [("en", ". ".join(words))] * 10 + [("en", " ".join(words[::100]))] * 200
    mine_collocations(
        make_texts_df(spark, rows), CollocationConfig(CountConfig(max_words=2))
    )
    keys, _ = unpack_pairs(shuffle_inputs[0])
    assert len(set(keys)) == 5
    assert np.ptp(np.divmod(keys, 2**32)) == 5


@pytest.mark.parametrize("max_words", [1, 3])
def test_mixed_frequency_phrases_with_null_and_duplicate_rows(spark, max_words):
    rows = [
        (None, "a z m. " * 10_000),
        (None, None),
        ("en", ""),
        ("xx", "alone. " * 10),
    ]
    rows += [(None, "b a y"), ("und", "z c n d")] * 10 + [(None, "x m e")] * 150
    config = CollocationConfig(CountConfig(max_words=max_words, trie_bytes=3))
    assert sort_rows(
        mine_collocations(make_texts_df(spark, rows), config).collect()
    ) == sort_rows(brute_force_collocations(rows, config))


def test_ranks_only_phrases_at_or_above_top_k_cutoff(spark, monkeypatch):
    n_rows = {}
    cumulative_counts = collocations.cumulative_counts

    def cumulative_counts_spy(df, groups, value, **counts):
        n_rows[value] = df.count()
        return cumulative_counts(df, groups, value, **counts)

    monkeypatch.setattr(collocations, "cumulative_counts", cumulative_counts_spy)
    # Three phrases share each score, so the top-4 cutoff falls within a tie.
    rows = [(None, f"a{n} b{n}. " * 5 + f"a{n}. " * (n // 3)) for n in range(60)] * 2
    rows += [("en", "x y. " * 10), ("de", None)]
    config = CollocationConfig(top=4)
    assert sort_rows(
        mine_collocations(make_texts_df(spark, rows), config).collect()
    ) == sort_rows(brute_force_collocations(rows, config))
    assert n_rows["place"] == 6 + 1


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    base = 10**15
    counts = {
        "a": base + 1,
        "b": base,
        "c": base + 2,
        "a b": base,
        "b c": base,
        "a b c": base // 3,
    }
    counts_df = create_small_dataframe(
        spark,
        [("en", *item) for item in counts.items()],
        "lang string, phrase string, count long",
    )
    assert sort_rows(score_phrases(counts_df, 50).drop("lang").collect()) == [
        ("a b c", base // 3, base + 1, base, 111_111),
        ("a b", base, base + 1, base, 999_999),
        ("b c", base, base, base + 2, 999_999),
    ]


@settings(deadline=None, database=None)
@given(
    st.sets(st.tuples(*[st.integers(0, 4)] * 3), min_size=1),
    st.lists(st.integers(-1, 4), min_size=30),
)
def test_trie_matches_exactly_the_inserted_phrases(phrases, text):
    phrases, windows = list(phrases), list(zip(text, text[1:], text[2:]))
    trie = DoubleArrayTrie.build(np.array(phrases))
    starts, states = trie.match(np.array(text).take, np.arange(len(windows)), 3)
    matches = [
        (start, phrases[phrase_id])
        for start, phrase_id in zip(starts, trie.phrase_numbers(states))
    ]
    assert matches == [
        (start, window) for start, window in enumerate(windows) if window in phrases
    ]
    assert trie.counts(states).tolist() == [windows.count(phrase) for phrase in phrases]
