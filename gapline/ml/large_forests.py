"""Random forests with too many nodes for a single process, trained and stored as a DataFrame.

MLlib trains only the top levels of the trees ("trunks"), whose leaves ("cells") hold a few thousand events each. One
shuffle then groups the binned events by cell, and the subtrees below each cell are grown locally. A tree is a trunk
plus one subtree per cell, so every tree is trained on all events. Several trees share a trunk and its shuffle, but
each has its own subtrees.

Rows are scored by cogrouping them with the subtrees of their cells. Only the trunks are ever held in a single process.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.ml.bins import pack_bins, unpack_bins
from gapline.ml.branches import NODE_DTYPE, grow_subtree, find_leaf_indices
from gapline.ml.preprocess import FEATURES_COL
from gapline.ml.training_set import TrainingSet
from gapline.operators.joins import ROWS_PER_TASK, broadcast_if_small
from gapline.operators.ranks import cumulative_counts
from gapline.session import materialize, scratch_folder, run_jobs_concurrently

_TREES_PER_TRUNK = 25
_MIN_CELL_EVENTS = 4096

_CELL_KEY = ["trunk", "cell"]
_SUBTREE_SCHEMA = "trunk int, cell int, tree int, nodes binary"
_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True, eq=False)
class LargeForestPredictor:
    """Predicts the mean of ``n_trees`` trees, clamped to the label range. ``cuts`` holds each feature's bin edges."""

    trunks: RandomForestRegressionModel
    branches: DataFrame
    cuts: list[list[float]]
    n_trees: int
    least: float
    greatest: float
    name: str = "forest"

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add prediction column ``output`` from the feature vector in ``df``. Large cells are salted to reduce skew."""
        cuts, salted_key = self.cuts, [*_CELL_KEY, "part"]
        # Multiples of this step sum exactly, so equal inputs give equal predictions regardless of summation order.
        step = math.ulp(2.0 * self.n_trees * max(-self.least, self.greatest, 1))

        def sum_leaf_values(events: pa.Table, subtrees: pa.Table) -> pa.Table:
            bins = unpack_bins(events["_bins"].to_pylist(), cuts)
            total = np.zeros(len(events))
            for nodes in subtrees.sort_by("tree")["nodes"].to_pylist():
                subtree = np.frombuffer(nodes, NODE_DTYPE)
                total += subtree["mean"][find_leaf_indices(subtree, bins)]
            return pa.table(
                {"_row": events["_row"], "total": np.rint(total / step) * step}
            )

        assigned_df = materialize(
            _assign_cells(df, self.trunks, cuts).withColumn(
                "_row", F.monotonically_increasing_id()
            )
        )
        exploded_df = _explode_by_trunk(assigned_df, "_row")
        salt_counts_df = broadcast_if_small(
            exploded_df.groupBy(_CELL_KEY).agg(
                F.ceil(F.count("*") / ROWS_PER_TASK).alias("n_parts")
            )
        )
        exploded_df = exploded_df.join(salt_counts_df, _CELL_KEY).withColumn(
            "part", F.pmod(F.xxhash64("_row"), "n_parts")
        )
        salts = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        subtrees_df = self.branches.join(salt_counts_df, _CELL_KEY).withColumn(
            "part", salts
        )

        n_tasks = _n_tasks(assigned_df, self.trunks)
        grouped_events, grouped_subtrees = (
            side.drop("n_parts").repartition(n_tasks, *salted_key).groupBy(salted_key)
            for side in (exploded_df, subtrees_df)
        )
        totals_df = grouped_events.cogroup(grouped_subtrees).applyInArrow(
            sum_leaf_values, "_row long, total double"
        )
        clamped_mean = F.least(
            F.greatest(F.sum("total") / self.n_trees, F.lit(self.least)),
            F.lit(self.greatest),
        )
        return assigned_df.join(
            totals_df.groupBy("_row").agg(clamped_mean.alias(output)), "_row"
        ).select(*df.columns, output)

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write the model to a new ``folder`` and return the metadata required by ``load``."""
        self.trunks.write().session(spark).save(f"{folder}/trunks")
        _write_subtrees(self.branches, f"{folder}/branches")
        return {
            "cuts": self.cuts,
            "n_trees": self.n_trees,
            "least": self.least,
            "greatest": self.greatest,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: Mapping[str, Any]
    ) -> LargeForestPredictor:
        """Load the model using the metadata returned by ``save``. Subtrees are read lazily from ``folder``."""
        trunks = (
            RandomForestRegressionModel.read().session(spark).load(f"{folder}/trunks")
        )
        return cls(
            trunks,
            spark.read.schema(_SUBTREE_SCHEMA).parquet(f"{folder}/branches"),
            **saved,
        )


def fit_large_forest(
    train: TrainingSet,
    df: DataFrame,
    estimator: RandomForestRegressor,
    max_trunk_nodes: int,
    min_label: float,
    max_label: float,
) -> LargeForestPredictor:
    """Fit the forest configured by ``estimator``. ``df`` holds ``train`` as feature vector, ``label`` and ``weight``."""
    n_trees = estimator.getNumTrees()
    seed = estimator.getSeed() % 2**64
    trees_per_trunk = _TREES_PER_TRUNK
    subtree_params = {
        "min_leaf": estimator.getMinInstancesPerNode(),
        "max_depth": estimator.getMaxDepth(),
    }
    n_rows = train.size
    n_trunks = math.ceil(n_trees / trees_per_trunk)
    n_bins = estimator.getMaxBins()
    min_cell_size = max(
        _MIN_CELL_EVENTS,
        subtree_params["min_leaf"],
        math.ceil(2 * n_rows * n_trunks / max_trunk_nodes),
    )
    trunk_params = {
        estimator.numTrees: n_trunks,
        estimator.minInstancesPerNode: min_cell_size,
    }
    trunks, cuts = run_jobs_concurrently(
        df.sparkSession,
        lambda: estimator.fit(df, trunk_params).setLeafCol("_cells"),
        lambda: train.shared(
            ("quantile cuts", n_bins),
            lambda: _compute_quantile_cuts(df, n_rows, n_bins),
        ),
    )
    subtree_params["n_candidates"] = _resolve_feature_subset_size(
        estimator.getFeatureSubsetStrategy(), trunks.numFeatures
    )

    def grow_cell_subtrees(events: pa.Table) -> pa.Table:
        trunk, cell = (events[name][0].as_py() for name in _CELL_KEY)
        bins = unpack_bins(events["_bins"].to_pylist(), cuts)
        train_arrays = bins, events["label"].to_numpy(), events["weight"].to_numpy()
        tree_ids = np.arange(
            trunk * trees_per_trunk,
            min((trunk + 1) * trees_per_trunk, n_trees),
            dtype=np.int32,
        )
        rngs = (
            np.random.default_rng([seed, tree_id, cell])
            for tree_id in tree_ids.tolist()
        )
        nodes = [
            grow_subtree(*train_arrays, rng, **subtree_params).tobytes() for rng in rngs
        ]
        key_columns = {
            "trunk": np.full_like(tree_ids, trunk),
            "cell": np.full_like(tree_ids, cell),
        }
        return pa.table(key_columns | {"tree": tree_ids, "nodes": nodes})

    exploded_df = _explode_by_trunk(_assign_cells(df, trunks, cuts), "label", "weight")
    subtrees_df = (
        exploded_df.repartition(_n_tasks(df, trunks), *_CELL_KEY)
        .groupBy(_CELL_KEY)
        .applyInArrow(grow_cell_subtrees, _SUBTREE_SCHEMA)
    )
    stored_subtrees_df = _write_subtrees(subtrees_df, scratch_folder(df.sparkSession))
    return LargeForestPredictor(
        trunks, stored_subtrees_df, cuts, n_trees, min_label, max_label
    )


def _resolve_feature_subset_size(strategy: str, n_features: int) -> int:
    """Convert an MLlib ``featureSubsetStrategy`` to the number of candidate features per node."""
    size_by_strategy = {
        "all": n_features,
        "sqrt": math.sqrt(n_features),
        "log2": math.log2(n_features),
    }
    size_by_strategy |= dict.fromkeys(("auto", "onethird"), n_features / 3)
    if (subset_size := size_by_strategy.get(strategy.lower())) is None:
        subset_size = (
            int(strategy) if strategy.isdigit() else float(strategy) * n_features
        )
    return min(max(1, math.ceil(subset_size)), n_features)


def _compute_quantile_cuts(
    df: DataFrame, n_rows: int, n_bins: int
) -> list[list[float]]:
    """Compute exact quantiles per feature. Each has ``n_rows`` values, so the required ranks are known up front."""
    positions = [(n_rows - 1) * (i / n_bins) for i in range(1, n_bins)]
    ranks = sorted(
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
    )
    values_df = df.select(
        F.posexplode(vector_to_array(FEATURES_COL)).alias("input", "value")
    )
    ranked_df = cumulative_counts(values_df, ["input"], "value", n=F.count("*"))
    first_rank = F.col("n_below")
    last_rank = F.col("n_below") + F.col("n") - 1
    matching_ranks = F.explode(
        F.filter(F.lit(ranks), lambda rank: rank.between(first_rank, last_rank))
    )
    rank_rows = (
        ranked_df.filter((first_rank < last_rank) | first_rank.isin(ranks))
        .select("input", matching_ranks, "value")
        .collect()
    )
    value_by_rank = {(feature, rank): value for feature, rank, value in rank_rows}

    def interpolate_quantile(feature: int, position: float) -> float:
        lower = value_by_rank[feature, math.floor(position)]
        upper = value_by_rank[feature, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    feature_indices = sorted({feature for feature, _ in value_by_rank})
    return [
        sorted({interpolate_quantile(feature, position) for position in positions})
        for feature in feature_indices
    ]


def _assign_cells(
    df: DataFrame, trunks: RandomForestRegressionModel, cuts: list[list[float]]
) -> DataFrame:
    """Add ``_cells`` (the row's leaf index in each trunk) and ``_bins`` (its packed feature bins)."""
    cells = vector_to_array("_cells").alias("_cells")
    bins = pack_bins(cuts).alias("_bins")
    return trunks.transform(df).select(*df.columns, cells, bins)


def _explode_by_trunk(assigned_df: DataFrame, *keep_cols: str) -> DataFrame:
    return assigned_df.select(
        F.posexplode(F.col("_cells").cast("array<int>")).alias(*_CELL_KEY),
        "_bins",
        *keep_cols,
    )


def _n_tasks(df: DataFrame, trunks: RandomForestRegressionModel) -> int:
    """Return an explicit partition count, so Spark does not coalesce these small but CPU-heavy partitions by size."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(2 * n_cores, math.ceil(df.count() * trunks.getNumTrees / ROWS_PER_TASK))


def _write_subtrees(subtrees_df: DataFrame, folder: str) -> DataFrame:
    subtrees_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)
    return subtrees_df.sparkSession.read.schema(_SUBTREE_SCHEMA).parquet(folder)
