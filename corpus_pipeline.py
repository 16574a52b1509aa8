"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
Every stage returns an empty DataFrame for empty input and passes extra columns through regardless of name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.llm.decontamination import drop_contaminated
from gapline.llm.frames import saved
from gapline.llm.near_duplicates import drop_near_duplicates
from gapline.llm.quality import fit_quality
from gapline.llm.secret_scan import SecretScanner
from gapline.llm.tables import (
    DECISION_SCORE,
    QUALITY_HOLDOUT,
    read_table,
    training_labels,
)
from gapline.llm.tokenizer import BytePairTokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the tables in ``sf_dir`` and drop rejected, NULL and blank texts."""
    model = fit_quality(
        read_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, QUALITY_HOLDOUT),
    )
    return model.keep_good(docs, DECISION_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping exactly one row (the lowest ID) per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. NULL and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. NULL text stays NULL."""
    return (
        SecretScanner.calibrate(docs)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (no tokens for NULL) and flag whether the encoding round-trips."""
    encoded = BytePairTokenizer.from_file().encode_checked(docs)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
