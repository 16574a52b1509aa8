"""Tests for one-bit quantized nearest-neighbour search, compared with exact search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gapline.llm import neighbours, queries
from gapline.llm.neighbours import CodeIndex, Quantizer, SearchConfig
from gapline.llm.tables import read_table
from gapline.operators.reshape import create_small_dataframe
from tests.llm.corpora import sort_rows, with_conflicting_columns


def embeddings(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def assert_close_to_exact(result, vectors, query_ids, k):
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    exact = {
        (query, vec_id)
        for query in query_ids
        for vec_id in np.argsort(-dot_products[query], kind="stable")[:k]
    }
    result = result.sort("query_id", "rank").toPandas()
    assert result["rank"].tolist() == list(range(1, k + 1)) * len(query_ids)
    assert result.equals(
        result.sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True]
        )
    )
    np.testing.assert_allclose(
        result.score, dot_products[result.query_id, result.vec_id], rtol=1e-12
    )
    assert len(exact & set(zip(result.query_id, result.vec_id))) >= 0.995 * len(exact)


def test_recall_on_sample_data(large_sample):
    spark = large_sample.spark
    data_dir = large_sample.root
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, data_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    assert_close_to_exact(
        queries.nearest_neighbours(spark, data_dir),
        vectors,
        range(0, len(vectors), 20),
        20,
    )


def test_recall_across_many_blocks_of_skewed_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(1500, 21)) * np.geomspace(5, 0.1, 21) + 3
    ) * rng.lognormal(size=(1500, 1))
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = CodeIndex.build(df, SearchConfig(block_rows=200, codes_per_query=1))
    result = index.search(df.where("vec_id < 500"), k=5)
    assert_close_to_exact(result, vectors, range(500), 5)


def test_estimates_are_unbiased_and_error_bound_holds_and_prunes_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 64)) + 1
    query_vectors = rng.normal(size=(50, 64))
    quantizer = Quantizer.around(vectors.mean(axis=0), SearchConfig())
    codes, scale, spread = quantizer.encode(vectors)
    estimates = quantizer.estimate(query_vectors, quantizer.directions(codes, scale))
    exact = query_vectors @ vectors.T
    error_bounds = 3 * np.outer(np.linalg.norm(query_vectors, axis=1), spread)
    assert codes.shape == (5000, 64)
    assert np.polyfit(exact.ravel(), estimates.ravel(), 1) == pytest.approx(
        [1, 0], abs=0.02
    )
    assert (np.abs(estimates - exact) <= error_bounds).mean() > 0.995
    assert (estimates + error_bounds >= np.sort(exact)[:, [-20]]).mean() < 0.1


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid = [(5, [1, 0]), (5, [1, 0]), (3, [1, 0]), (4, [0, 1]), (4, [1, 0]), (7, [-2])]
    invalid = [
        (None, [9, 9]),
        *enumerate(
            [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]], start=10
        ),
    ]
    df = with_conflicting_columns(embeddings(spark, valid + invalid))
    actual = CodeIndex.build(df).search(df.where("vec_id >= 5"), k=20).collect()
    assert sort_rows(actual) == [
        (5, 1, 3, 1),
        (5, 2, 4, 1),
        (5, 3, 7, -2),
        (7, 1, 3, -2),
        (7, 2, 4, -2),
        (7, 3, 5, -2),
    ]


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    df = embeddings(spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(400)])
    index = CodeIndex.build(df, SearchConfig(block_values=300, codes_per_query=1))
    result = index.search(df.where("vec_id = 1"), k=3)
    assert [row.vec_id for row in result.sort("rank").collect()] == [0, 2, 3]


def test_oversized_vector_is_not_indexed_and_tiles_exclude_raw_vectors(
    spark, monkeypatch
):
    tile_cols, real_tiles = [], neighbours._tiles
    monkeypatch.setattr(
        neighbours,
        "_tiles",
        lambda df, *args: tile_cols.append(df.columns) or real_tiles(df, *args),
    )
    vectors_df = embeddings(spark, [(1, [1, 0]), (2, [2, 1]), (3, [9] * 50_000)])
    index = CodeIndex.build(vectors_df)
    assert sort_rows(index.search(vectors_df, k=1).collect()) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
        (3, 1, 2, 27),
    ]
    assert len(index.quantizer.centre) == 2 and tile_cols[0] == [
        "id",
        "code",
        "scale",
        "spread",
    ]


def test_search_returns_empty_without_queries_or_candidates(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    for corpus_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert CodeIndex.build(corpus_df).search(query_df, 3).collect() == []
