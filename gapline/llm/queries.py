"""Queries that apply each corpus operator to a full table in a data directory and return a compact result."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.llm.collocations import mine_collocations
from gapline.llm.decontamination import find_contamination
from gapline.llm.frames import make_batch_udf, utf8
from gapline.llm.html_text import extract_main_text
from gapline.llm.near_duplicates import find_near_duplicate_groups
from gapline.llm.neighbours import CodeIndex
from gapline.llm.quality import fit_quality
from gapline.llm.repeats import remove_repeats
from gapline.llm.secret_scan import PATTERNS, RANDOM, SecretScanner
from gapline.llm.sharding import write_shards
from gapline.llm.substrings import remove_repeated_windows
from gapline.llm.tables import (
    DECISION_SCORE,
    QUALITY_HOLDOUT,
    TOXICITY_HOLDOUT,
    Fold,
    read_table,
    training_labels,
)
from gapline.llm.tokenizer import BytePairTokenizer
from gapline.llm.toxicity import fit_toxicity
from gapline.session import scratch_folder


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out a third of the labels from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(docs, training_labels(spark, data_dir, TOXICITY_HOLDOUT))
    return _select_predictions(model.score(docs), TOXICITY_HOLDOUT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    n_bytes = F.length(utf8("text")).cast("long")
    return remove_repeats(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = BytePairTokenizer.from_file()
    return tokenizer.decode(tokenizer.encode(_read_documents(spark, data_dir))).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        make_batch_udf(spark, _hash_token_ids, "string")("token_ids").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a quarter of the labels from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(docs, training_labels(spark, data_dir, QUALITY_HOLDOUT))
    return _select_predictions(model.score(docs), QUALITY_HOLDOUT)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 80% of their word bigrams."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir), shingle_words=2)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of pattern-matched spans, and all spans as kind:start:end."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = _read_documents(spark, data_dir)
    scanned_docs = SecretScanner.calibrate(docs).find(docs, whole_matches=True)
    return scanned_docs.select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return CodeIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards in a scratch directory and return the shard each was read back from."""
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"), scratch_folder(spark)
    )
    return sharded_docs.select(
        "doc_id", "shard", (F.length("shard") - 1).alias("local_depth"), "n_bytes"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item, match position and similarity."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language, among those occurring at least ten times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return per-document word counts and a digest of the rest."""
    n_removed = F.aggregate(
        "removed_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_windows(
        _read_documents(spark, data_dir), window_words=50
    ).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored_docs: DataFrame, holdout: Fold) -> DataFrame:
    predicted = (F.col("score") >= DECISION_SCORE).cast("int")
    return scored_docs.select(
        "doc_id",
        holdout.holds_row().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _hash_token_ids(ids: pa.ListArray) -> pa.Array:
    """Return the SHA-256 digest of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    values = ids.values.to_numpy().astype("<u4")
    digests = [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(ids.offsets.to_pylist())
    ]
    return pa.array(digests, pa.string())
