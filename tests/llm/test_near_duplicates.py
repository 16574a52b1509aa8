"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from gapline.llm import near_duplicates, queries
from gapline.llm.components import find_connected_components
from gapline.llm.minmax_hash import MinMaxHasher, shingle_set
from gapline.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from gapline.operators.reshape import create_small_dataframe
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def shingles(text, n_words):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_duplicate_groups(rows, n_words):
    shingle_sets = [shingles(text, n_words) for _, text in rows]

    def is_similar(left, right):
        sizes = sorted([len(left), len(right)])
        return 100 * sizes[0] >= 80 * sizes[1] > 0 and 180 * len(
            left & right
        ) >= 80 * sum(sizes)

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    for index, group in connected_components(range(len(rows)), edges).items():
        min_doc_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield rows[index][0], len(shingle_sets[index]), min_doc_id, rows[index][
            0
        ] == min_doc_id


def assert_matches_brute_force(docs, rows, n_words):
    assert sort_rows(find_near_duplicate_groups(docs, n_words).collect()) == sort_rows(
        brute_force_duplicate_groups(rows, n_words)
    )


def test_sample_matches_brute_force(sample, sample_texts):
    actual = queries.near_duplicate_components(sample.spark, sample.root).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_duplicate_groups(list(sample_texts.items()), 2)
    )


def test_similarity_thresholds_transitive_matches_and_tokenization(spark):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    texts = [
        make_text("a", 0, 101),
        make_text("a", 0, 81),
        make_text("b", 0, 101),
        make_text("b", 0, 80),
        make_text("c", 0, 6),
        make_text("c", 0, 5),
    ]
    texts += ["One", "one\n", "ÉCOLE", "éCOLE", "x\xa0y", "x y", "X\x0b\x0cY"]
    texts += [
        make_text("d", 8 * step, 8 * step + 100)
        for step in random.Random(0).sample(range(40), 40)
    ]
    rows = list(enumerate(texts))
    assert [row[2] for row in brute_force_duplicate_groups(rows, 2)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
        10,
        11,
        11,
    ] + [13] * 40
    assert_matches_brute_force(documents(spark, rows), rows, 2)


def test_no_missed_matches_among_many_documents_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_LOAD", 16_000)
    rows = [
        (doc_id, replace_words(generate_text(1, 140), 5, doc_id))
        for doc_id in range(150)
    ]
    assert 10 < len({row[2] for row in brute_force_duplicate_groups(rows, 2)}) < 140
    assert_matches_brute_force(documents(spark, rows), rows, 2)


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    assert_matches_brute_force(odd_docs, make_edge_case_rows(), 5)


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 300)
    expected = [(3, text), (None, generate_text(2, 50)), *set(make_edge_case_rows())]
    duplicates = [
        (3, text),
        (4, replace_words(text, 2, 0)),
        (None, text),
        (None, generate_text(2, 50)),
        (9002, ""),
    ]
    docs = with_conflicting_columns(documents(spark, expected + duplicates))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_handles_empty_input(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(300, 400)),
        *((599, n) for n in range(500, 600)),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    expected = [
        (node, min(group))
        for node, group in connected_components(range(1400), edges).items()
        if node != min(group)
    ]
    roots = find_connected_components(
        create_small_dataframe(spark, edges, "node long, other long")
    )
    assert sort_rows(roots.collect()) == sort_rows(expected)


def test_minmax_hash_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    left = shingle_set(b"a b c", 1)
    right = shingle_set(b"b c d", 1)
    hashers = [MinMaxHasher(n_permutations=16, seed=seed) for seed in range(2000)]
    estimates = [
        (hasher.extremes(left) == hasher.extremes(right)).mean() for hasher in hashers
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * 0.25 / 32


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    hasher = MinMaxHasher(threshold)
    assert (1 - threshold**hasher.band_size) ** hasher.n_bands <= 1e-5
