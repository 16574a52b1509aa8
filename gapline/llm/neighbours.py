"""Maximum inner product search using randomly rotated one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is mean-centred and randomly rotated, and the signs of the result form its code. With two
correction factors, the code gives an unbiased estimate of any inner product and an error bound for that
estimate. Only vectors whose upper bound could place them in a query's top k are reranked with exact scores.

Codes and queries are hash-partitioned into blocks by id, and each pair of blocks forms a tile of bounded
size. Tiles do not include candidate vectors. The first pass finds each query's top candidates, whose exact
scores set a threshold. The second finds all candidates whose upper bound meets it and joins only their vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.llm.frames import limit_arrow_batch_bytes, saved
from gapline.operators.joins import broadcast_if_small

_CODES_SCHEMA = (
    "id long, vector array<double>, code binary, scale double, spread double"
)
_VALUES_PER_BATCH = 2**21

# Returns row and column indices, given a query batch, its estimate matrix and each code's error bound per unit query.
_CandidateSelector = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class SearchConfig:
    """Settings for code length, block sizes and error bound width.

    A code has one bit per dimension, and at least ``min_code_bits``. The bound spans ``confidence`` standard
    errors; 3 gives a worst-case false negative rate of about 1 in 1,000. A query block holds about
    ``block_values`` vector components, capped at roughly ``block_rows`` vectors. A code block has
    ``codes_per_query`` times as many rows.
    """

    min_code_bits: int = 512
    confidence: float = 3.0
    block_values: int = 2**20
    block_rows: int = 8192
    codes_per_query: int = 8
    seed: int = 42


@dataclass(frozen=True, eq=False)
class Quantizer:
    """One-bit quantizer defined by the mean vector and a random rotation into the code space."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, config: SearchConfig) -> Quantizer:
        """Create a quantizer with a random rotation. Vectors shorter than the code are effectively zero-padded."""
        n_bits = 8 * math.ceil(max(len(centre), config.min_code_bits) / 8)
        basis, _ = np.linalg.qr(
            np.random.default_rng(config.seed).normal(size=(n_bits, len(centre)))
        )
        return cls(centre, basis.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed code, its bias-correcting scale and the standard error of its estimates."""
        rotated = (vectors - self.centre) @ self.rotation
        n_bits = rotated.shape[1]
        squared_norm = (rotated**2).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros_like(l1_norm), where=l1_norm > 0
        )
        std_error = np.sqrt(
            np.maximum(scale**2 * n_bits - squared_norm, 0) / (n_bits - 1)
        )
        return np.packbits(rotated > 0, axis=1), scale, std_error

    def directions(self, codes: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Decode packed codes into scaled signs and invert the rotation. Runs once per code, not once per query."""
        rotation = self.rotation.T.astype(np.float32)
        batch_size = max(1, _VALUES_PER_BATCH // self.rotation.shape[1])
        batches = np.split(codes, range(batch_size, len(codes), batch_size))
        signs = (
            np.unpackbits(batch, axis=1).astype(np.float32) * 2 - 1 for batch in batches
        )
        return np.concatenate([batch @ rotation for batch in signs]) * scale[:, None]

    def estimate(self, queries: np.ndarray, directions: np.ndarray) -> np.ndarray:
        """Estimate the inner products of queries (rows) and vectors (columns) from the decoded ``directions``."""
        return queries @ directions.T + (queries @ self.centre)[:, None]


@dataclass(frozen=True, eq=False)
class CodeIndex:
    """A materialized table of all valid vectors with their codes and correction factors."""

    codes: DataFrame
    size: int
    quantizer: Quantizer
    config: SearchConfig

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        config: SearchConfig = SearchConfig(),
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> CodeIndex:
        """Index all rows with an integer id.

        Vectors that are NULL, empty or all zeros, or contain a NULL or non-finite component, are skipped. Rows are
        deduplicated by id, keeping the greatest vector. The index dimension is the most common vector length, with
        ties going to the larger. Shorter vectors are zero-padded; longer ones are assumed to come from a different
        embedding space and are excluded.
        """
        vectors = saved(_get_valid_vectors(rows, id_col, vector_col))
        length_counts = dict(vectors.groupBy(F.size("vector")).count().collect())
        dimension = max(
            length_counts, key=lambda length: (length_counts[length], length), default=0
        )
        size = sum(n for length, n in length_counts.items() if length <= dimension)
        centre = np.zeros(1)
        if size:
            vectors = vectors.filter(F.size("vector") <= dimension).withColumn(
                "vector", _resize_vector(dimension)
            )
            centre = (
                vectors.agg(Summarizer.mean(array_to_vector("vector")))
                .first()[0]
                .toArray()
            )
        quantizer = Quantizer.around(centre, config)
        limit_arrow_batch_bytes(rows.sparkSession)
        codes = vectors.mapInArrow(
            partial(_encode, quantizer), _CODES_SCHEMA
        ).withColumn("digest", F.xxhash64("vector"))
        return cls(saved(codes), size, quantizer, config)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours (all, if fewer exist) as query_id, rank, vec_id and score.

        The score is the exact inner product in double precision, and ties go to the smaller id. The vector with
        the query's own id is excluded. Invalid and duplicate queries are handled as in ``build``. The result is
        empty if there are no queries or no candidates.
        """
        if k < 1:
            raise ValueError("A search needs at least one neighbour per query")
        dimension = len(self.quantizer.centre)
        query_df = saved(
            _get_valid_vectors(queries, id_col, vector_col).withColumn(
                "vector", _resize_vector(dimension)
            )
        )
        block_rows = min(self.config.block_rows, self.config.block_values / dimension)
        n_query_blocks = max(1, math.ceil(query_df.count() / block_rows))
        n_code_blocks = max(
            1, math.ceil(self.size / block_rows / self.config.codes_per_query)
        )
        code_tiles = _tiles(
            self._distinct_codes(k + 1),
            "code_block",
            n_code_blocks,
            "query_block",
            n_query_blocks,
        )
        query_vectors = broadcast_if_small(query_df.toDF("query_id", "query"))
        quantizer = self.quantizer
        confidence = self.config.confidence
        tile_key = ("query_block", "code_block")

        def scan_codes(
            query_rows: DataFrame, selector: _CandidateSelector
        ) -> DataFrame:
            def search_tile(query_block: pa.Table, code_block: pa.Table) -> pa.Table:
                return _search_tile(
                    query_block, code_block, quantizer, confidence, selector
                )

            query_tiles = _tiles(
                query_rows, "query_block", n_query_blocks, "code_block", n_code_blocks
            )
            tiles = query_tiles.groupBy(*tile_key).cogroup(
                code_tiles.groupBy(*tile_key)
            )
            return tiles.applyInArrow(
                search_tile, "query_id long, vec_id long, score double"
            )

        def rerank(pairs: DataFrame) -> DataFrame:
            vectors = self.codes.select(F.col("id").alias("vec_id"), "vector")
            score = F.aggregate(
                F.zip_with("query", "vector", lambda x, y: x * y),
                F.lit(0.0),
                lambda acc, x: acc + x,
            )
            vector_pairs = pairs.join(vectors, "vec_id").join(query_vectors, "query_id")
            return _select_top_k(vector_pairs.withColumn("score", score), k)

        first_pass = rerank(
            _select_top_k(
                scan_codes(query_df, partial(_select_top_estimates, 2 * k + 1)), 2 * k
            )
        )
        thresholds = first_pass.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("score").alias("floor")
        )
        return rerank(
            scan_codes(
                query_df.join(saved(thresholds), "id", "left"), _select_within_bound
            )
        )

    def _distinct_codes(self, max_copies: int) -> DataFrame:
        """Return ids, codes and correction factors, keeping at most ``max_copies`` rows per distinct vector.

        Identical vectors have the same score, so only those with the smallest ids can appear in the results.
        """
        row_number = F.row_number().over(
            Window.partitionBy("digest", "code").orderBy("id")
        )
        ranked = self.codes.select(
            "id", "code", "scale", "spread", row_number.alias("copy_no")
        )
        return ranked.filter(F.col("copy_no") <= max_copies).drop("copy_no")


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _get_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _resize_vector(dimension: int) -> Column:
    """Zero-pad or truncate the vector to ``dimension``. Truncated components would only be multiplied by zero."""
    return F.slice(
        F.concat("vector", F.array_repeat(F.lit(0.0), dimension - F.size("vector"))),
        1,
        dimension,
    )


def _tiles(
    rows: DataFrame, own: str, n_own: int, other: str, n_other: int
) -> DataFrame:
    """Assign each row to a block by hashing its id, then replicate it for every block on the other side."""
    with_block = rows.withColumn(
        own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")
    )
    return with_block.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _encode(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        codes, scale, std_error = quantizer.encode(_to_matrix(batch["vector"]))
        packed = pa.array([code.tobytes() for code in codes])
        yield pa.record_batch(
            [*batch.columns, packed, scale, std_error],
            [*batch.column_names, "code", "scale", "spread"],
        )


def _search_tile(
    queries: pa.Table,
    codes: pa.Table,
    quantizer: Quantizer,
    confidence: float,
    selector: _CandidateSelector,
) -> pa.Table:
    """Select candidate pairs from a query block and a code block, with the estimated inner product as ``score``."""
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if not len(codes):
        return results[0]
    ids, scale, std_error = (
        codes[name].to_numpy() for name in ("id", "scale", "spread")
    )
    bits = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8).reshape(
        len(codes), -1
    )
    directions = quantizer.directions(bits, scale)
    # Add a tolerance: even a code with no quantization error has its direction rounded to single precision.
    margin = confidence * std_error + 1e-5 * (
        np.linalg.norm(directions, axis=1) + np.linalg.norm(quantizer.centre)
    )

    for batch in filter(len, queries.to_batches(max(1, _VALUES_PER_BATCH // len(ids)))):
        estimates = quantizer.estimate(_to_matrix(batch["vector"]), directions)
        rows, columns = selector(batch, estimates, margin)
        pairs = {
            "query_id": batch["id"].to_numpy()[rows],
            "vec_id": ids[columns],
            "score": estimates[rows, columns],
        }
        results.append(pa.table(pairs).filter(pairs["query_id"] != pairs["vec_id"]))
    return pa.concat_tables(results)


def _select_top_estimates(
    n: int, queries: pa.RecordBatch, estimates: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``n`` highest estimates for each query."""
    n = min(n, estimates.shape[1])
    return (
        np.arange(len(queries)).repeat(n),
        np.argpartition(estimates, -n, axis=1)[:, -n:].ravel(),
    )


def _select_within_bound(
    queries: pa.RecordBatch, estimates: np.ndarray, margin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of estimates whose upper bound is at least the query's ``floor``, or all if it is NULL."""
    upper_bounds = estimates + np.outer(
        np.linalg.norm(_to_matrix(queries["vector"]), axis=1), margin
    )
    return np.nonzero(
        ~(upper_bounds < queries["floor"].to_numpy(zero_copy_only=False)[:, None])
    )
