"""Sample a bounded set of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapline.llm.frames import saved, utf8

# Fraction of the sample guaranteed to each class, however rare, provided it has enough examples.
_RESERVED_SHARE = 0.05


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``text`` (bytes), ``label`` and ``draw`` (the sampling hash).

    Labels other than 0 and 1, NULL ids and ids without a matching document are dropped. Rows are
    deduplicated by id, keeping the maximum label and the maximum text.
    """
    doc_ids = docs.select(F.col(id_col).alias("id"))
    labelled = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    labelled = (
        labelled.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    hashed = labelled.join(doc_ids.distinct(), "id", "left_semi").withColumn(
        "draw", F.xxhash64("id")
    )
    negative, positive = (
        hashed.filter(F.col("label") == n).orderBy("draw", "id").limit(max_examples)
        for n in (0, 1)
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", "id"))
    ranked = negative.union(positive).withColumn(
        "is_spare", rank > _RESERVED_SHARE * max_examples
    )
    sampled = F.broadcast(ranked.orderBy("is_spare", "draw", "id").limit(max_examples))
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).join(
        sampled, "id"
    )
    return saved(
        texts.groupBy("id", "draw", "label").agg(F.max("text").alias("text")).drop("id")
    )
