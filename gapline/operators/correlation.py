"""Pearson correlations for all column pairs, using pairwise-complete observations.

MLlib's correlation matrix requires complete rows, and one SQL aggregate per pair would need thousands
of aggregation buffers. Instead, each task uses NumPy to reduce its partition to one row of moments per
pair, and Spark merges these partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.functions.numeric import clip
from gapline.operators.reshape import create_small_dataframe

# Correlations this close to zero are rounding noise.
_NOISE_TOLERANCE = 1e-9

_MOMENTS_SCHEMA = "pair bigint, n double, mean_a double, mean_b double, aa double, bb double, ab double"


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``name_a, name_b, n_pairs, corr`` for each column pair. ``corr`` is NULL if either is constant."""
    names = sorted(columns)
    numeric_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in names))
    moments_df = numeric_df.mapInArrow(
        _make_moments_aggregator(len(names)), _MOMENTS_SCHEMA
    )

    # Shift by the smallest partition mean so that a constant column has exactly zero variance.
    offsets = {
        side: F.col(f"mean_{side}")
        - F.min(f"mean_{side}").over(Window.partitionBy("pair"))
        for side in "ab"
    }

    def merge_moments(left: str, right: str) -> Column:
        n, x, y = F.col("n"), F.col(left), F.col(right)
        return (
            F.sum(left + right)
            + F.sum(n * x * y)
            - F.sum(n * x) * F.sum(n * y) / F.sum(n)
        )

    corr = clip(
        F.try_divide(
            merge_moments("a", "b"),
            F.sqrt(merge_moments("a", "a")) * F.sqrt(merge_moments("b", "b")),
        ),
        1.0,
    )
    corr_df = (
        moments_df.withColumns(offsets)
        .groupBy("pair")
        .agg(F.sum("n").alias("n"), corr.alias("corr"))
    )

    pairs = [(index, *pair) for index, pair in enumerate(combinations(names, 2))]
    pairs_df = create_small_dataframe(
        df.sparkSession, pairs, "pair bigint, name_a string, name_b string"
    )
    return pairs_df.join(corr_df, "pair", "left").select(
        "name_a",
        "name_b",
        F.zeroifnull("n").cast("bigint").alias("n_pairs"),
        F.when(F.abs("corr") <= _NOISE_TOLERANCE, 0.0)
        .otherwise(F.col("corr"))
        .alias("corr"),
    )


def _make_moments_aggregator(
    n_columns: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the per-partition moments aggregator. It is a closure, so executors do not need this package.

    Each pair is shifted by its own first complete row. A single offset per column would lose all
    precision when that column's outliers are in rows excluded from the pair.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_indices = np.array(np.triu_indices(n_columns, k=1))
        origin = np.full(pair_indices.shape, np.nan)
        sums, sum_squares = np.zeros((2, *pair_indices.shape))
        n, sum_products = np.zeros(pair_indices.shape)
        for batch in filter(len, batches):
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            for chunk in np.array_split(np.arange(len(n)), n_columns):
                pair_values = values[pair_indices[:, chunk]]
                is_complete = ~np.isnan(pair_values).any(axis=0)
                first_complete = pair_values[
                    :, np.arange(len(chunk)), is_complete.argmax(axis=1)
                ]
                origin[:, chunk] = np.where(
                    n[chunk] == 0, first_complete, origin[:, chunk]
                )
                shifted = np.where(
                    is_complete, pair_values - origin[:, chunk, None], 0.0
                )
                n[chunk] += is_complete.sum(axis=1)
                sums[:, chunk] += shifted.sum(axis=2)
                sum_squares[:, chunk] += np.einsum("spr,spr->sp", shifted, shifted)
                sum_products[chunk] += np.einsum("pr,pr->p", *shifted)
        mean_offset = sums / np.maximum(n, 1)
        fields = [
            np.arange(len(n)),
            n,
            *(origin + mean_offset),
            *(sum_squares - sums * mean_offset),
            sum_products - sums[0] * mean_offset[1],
        ]
        names = ["pair", "n", "mean_a", "mean_b", "aa", "bb", "ab"]
        yield pa.RecordBatch.from_arrays([field[n > 0] for field in fields], names)

    return aggregate_partition
