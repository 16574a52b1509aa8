"""Helpers for building and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_long(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot numeric columns to long format, with the column name in ``name_col`` and ``value`` as a double.

    Compiles to a single generator, whereas ``unpivot`` would compile one projection per column.
    """
    values = ", ".join(f"double(`{column}`)" for column in value_cols)
    labels = ", ".join(f"'{column}'" for column in value_cols)
    exploded_df = df.selectExpr(
        *id_cols, f"posexplode(array({values})) AS (_index, value)"
    )
    return exploded_df.selectExpr(
        *id_cols, f"array({labels})[_index] AS {name_col}", "value"
    )


def build_label_grid(spark: SparkSession, **labels: Sequence[str]) -> DataFrame:
    """Build the Cartesian product of small label sets so that reports can include combinations with no data."""
    grid_df = spark.range(1, numPartitions=1)
    for name, values in labels.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(list(values))))
    return grid_df.drop("id")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
