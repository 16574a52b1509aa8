"""Readers for the tables in a corpus directory, and the label holdout folds used by the built-in jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Fold(NamedTuple):
    """A hash-based fold: the documents where the CRC-32 of the id string modulo ``n_folds`` equals ``remainder``."""

    remainder: int
    n_folds: int

    def holds_row(self) -> Column:
        """Return a predicate that is true if a row's ``doc_id`` is in this fold. NULL ids belong to no fold."""
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.n_folds
        ).eqNullSafe(self.remainder)


TOXICITY_HOLDOUT = Fold(remainder=1, n_folds=3)
QUALITY_HOLDOUT = Fold(remainder=2, n_folds=4)

# Decision threshold: the minimum classifier score for a positive prediction.
DECISION_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str, holdout: Fold) -> DataFrame:
    """Read the labels, excluding the ``holdout`` fold used to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~holdout.holds_row())
