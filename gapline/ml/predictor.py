"""Common interface for fitted models."""

from __future__ import annotations

from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession


class Predictor(Protocol):
    """A fitted model that predicts the direction or the size of the gap."""

    name: str

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add prediction column ``output`` to ``df``, which must contain the feature vector."""

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write the model to a new ``folder`` and return the JSON-serializable metadata required to load it."""
