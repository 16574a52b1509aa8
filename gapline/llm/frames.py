"""Shared helpers for corpus operators: document keys, materialized intermediate tables and Arrow batching."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gapline.session import scratch_folder, setting

# Composite key that identifies documents even with NULL or duplicate ids. Only rows with equal id and text share it.
DOC_KEY = ["id_hash", "text_hash"]

# Approximate size of the Arrow batches sent to Python, so worker memory depends only on the longest text.
_BATCH_BYTES = 2**20


def doc_key(id_col: str, text_col: str) -> list[Column]:
    """Return the two ``DOC_KEY`` columns, which are never NULL."""
    return [
        F.xxhash64(id_col).alias("id_hash"),
        F.xxhash64(text_col).alias("text_hash"),
    ]


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating NULL as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def pack_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add ``DOC_KEY`` and nest all input columns in a ``row`` struct to avoid collisions with temporary columns."""
    return docs.select(*doc_key(id_col, text_col), F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing any fields with the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    columns = {name: F.col("row")[name] for name in names} | extra_columns
    return df.select(*(column.alias(name) for name, column in columns.items()))


def saved(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning. The upstream shuffle files are
    no longer needed, so Spark is told to clean them up immediately. Aggregates are also materialized before
    being joined back to their source rows: Spark can only split a skewed join key if both sides are shuffled
    for that join.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all shuffle partitions, for small but compute-heavy data.

    The explicit partition count prevents Spark from coalescing the small partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size in bytes, since a row limit does not bound memory for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on each batch of Arrow arrays to produce an array of ``return_type``."""
    limit_arrow_batch_bytes(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = func(*columns)
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory in each one.
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(process_batch, return_type)


def make_row_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` once per row, transferring the data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return make_batch_udf(spark, process_rows, return_type)
