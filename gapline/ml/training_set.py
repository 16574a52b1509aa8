"""Training events, preprocessed and materialized for iterative learners."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.config import PreprocessConfig
from gapline.features.names import DIRECTION, TARGET
from gapline.ml.preprocess import FEATURES_COL, Preprocessing
from gapline.session import Result, materialize

BALANCED_WEIGHT = "balanced_weight"

# Each training iteration scans every partition and sends back its statistics. Scaling the partition
# count as sqrt(row count / _PARTITION_UNIT) keeps both the scan time and the network cost low.
_PARTITION_UNIT = 1_000


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Materialized training data: key columns, feature vector, both labels and a balanced class weight."""

    rows: DataFrame
    size: int
    preprocessing: Preprocessing
    _shared: dict[Hashable, Any] = field(default_factory=dict, init=False, repr=False)
    _locks: dict[Hashable, threading.Lock] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def build(
        cls, train_df: DataFrame, config: PreprocessConfig = PreprocessConfig()
    ) -> TrainingSet:
        """Fit and apply preprocessing on ``train_df`` once, for reuse by all models."""
        return cls.from_fitted(train_df, Preprocessing.fit(train_df, config))

    @classmethod
    def from_fitted(
        cls, train_df: DataFrame, preprocessing: Preprocessing
    ) -> TrainingSet:
        """Apply ``preprocessing`` and add sample weights that balance the two direction classes."""
        size, n_up = train_df.agg(
            F.count("*"), F.count_if(F.col(DIRECTION) == 1)
        ).first()
        class_size = F.when(F.col(DIRECTION) == 1, n_up).otherwise(size - n_up)
        weighted_df = preprocessing.with_vector(train_df).select(
            "symbol",
            "date",
            FEATURES_COL,
            TARGET,
            DIRECTION,
            (size / 2 / class_size).alias(BALANCED_WEIGHT),
        )
        # Partitioning and row order depend only on the data, so seeded training is reproducible on any cluster.
        n_partitions = math.ceil(math.sqrt(size / _PARTITION_UNIT))
        partitioned_df = weighted_df.repartition(
            n_partitions, "symbol", "date"
        ).sortWithinPartitions("symbol", "date")
        return cls(materialize(partitioned_df), size, preprocessing)

    def shared(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the result cached under ``key`` for all learners, calling ``compute`` on first access."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._shared:
                self._shared[key] = compute()
            return self._shared[key]
