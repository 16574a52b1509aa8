"""Tests for sharding by extendible hashing, compared with recursive bucket splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapline.llm import queries
from gapline.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows


def split(bucket, max_bytes, depth=0):
    """Map each id to its shard by recursively splitting a bucket of (id, hash bits, size) entries."""
    if len(bucket) == 1 or sum(size for *_, size in bucket) <= max_bytes:
        return {id_: "h" + bits[:depth] for id_, bits, _ in bucket}
    zero_bucket, one_bucket = (
        [entry for entry in bucket if entry[1][depth] == bit] for bit in "01"
    )
    return split(zero_bucket, max_bytes, depth + 1) | split(
        one_bucket, max_bytes, depth + 1
    )


def get_shard_assignments(docs, max_bytes):
    return dict(assign_shards(docs, max_bytes).select("doc_id", "shard").collect())


@pytest.fixture(scope="module")
def uneven(spark):
    return documents(
        spark,
        [
            (doc_id, "é" * (3000 if doc_id % 97 == 0 else doc_id % 40))
            for doc_id in range(600)
        ],
    )


@pytest.mark.parametrize("max_bytes", [1000, 6000, 10**6])
def test_only_oversized_buckets_are_split(uneven, max_bytes):
    hashed = uneven.select(
        "doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text")
    ).collect()
    entries = [(id_, f"{bits % 2**64:064b}", size) for id_, bits, size in hashed]
    assert get_shard_assignments(uneven, max_bytes) == split(entries, max_bytes)


def test_adding_documents_only_splits_existing_shards(uneven):
    before = get_shard_assignments(uneven.filter("doc_id < 450"), 7000)
    after = get_shard_assignments(uneven, 7000)
    assert all(after[id_].startswith(shard) for id_, shard in before.items())
    assert any(after[id_] == shard for id_, shard in before.items())


def test_duplicate_rows_over_size_limit_are_distributed_across_shards(spark):
    docs = documents(
        spark, [(1, "x" * 100)] * 200 + [(doc_id, "y" * 50) for doc_id in range(2, 100)]
    )
    sizes = (
        assign_shards(docs, 1000)
        .groupBy("shard")
        .agg(F.sum("n_bytes"), F.count("*"))
        .collect()
    )
    assert max(row[1] for row in sizes) <= 1000 and sum(row[2] for row in sizes) == 298


def test_edge_case_rows_are_written_once_with_one_file_per_shard(odd_docs, tmp_path):
    written_df = write_shards(odd_docs, str(tmp_path / "shards"), 1500)
    assert sort_rows(written_df.select("doc_id", "text").collect()) == sort_rows(
        make_edge_case_rows()
    )
    assert all(
        row.hash == row.depth == row["a.b"] == "mine" for row in written_df.collect()
    )
    for shard, n_bytes, n_rows in (
        written_df.groupBy("shard").agg(F.sum("n_bytes"), F.count("*")).collect()
    ):
        assert n_bytes <= 1500 or n_rows == 1
        assert (
            len(list((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))) == 1
        )


def test_handles_empty_input(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path / "shards")).collect() == []


def test_query_returns_every_document(sample, sample_texts):
    actual = (
        queries.document_shards(sample.spark, sample.root)
        .select("doc_id", "n_bytes")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (id_, len(text.encode())) for id_, text in sample_texts.items()
    )
