"""Validation of primary key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.operators.reshape import union_by_name


def count_key_violations(
    key_dfs: Mapping[str, DataFrame], label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_rows``), NULL keys (``n_missing_key``) and duplicates (``n_repeated``) per DataFrame and group.

    Each DataFrame's key is all of its columns except ``group_cols``; duplicates are rows beyond the first per key.
    The DataFrames share one shuffle, and ``label_col`` holds their names.
    """

    def tag_rows(name: str, df: DataFrame) -> DataFrame:
        has_null_key = F.expr(
            " OR ".join(
                f"`{column}` IS NULL"
                for column in df.columns
                if column not in group_cols
            )
        )
        return df.withColumns({label_col: F.lit(name), "_is_missing": has_null_key})

    combined_df = union_by_name(tag_rows(name, df) for name, df in key_dfs.items())
    has_null_key = F.col("_is_missing")
    row_count = F.col("count")
    return (
        combined_df.groupBy(combined_df.columns)
        .count()
        .groupBy(*group_cols, label_col)
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(has_null_key, row_count).otherwise(0)).alias("n_missing_key"),
            F.sum(F.when(has_null_key, 0).otherwise(row_count - 1)).alias("n_repeated"),
        )
    )
