"""Save and load fitted classifiers as versioned JSON on any file system that Spark can access.

Saving atomically publishes a model as the latest version in its folder and retains earlier versions.
Loading executes no code and returns a model whose scores are identical to the original's.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from gapline.llm.attention import GatedAttention
from gapline.llm.quality import QualityModel
from gapline.llm.toxicity import ToxicityConfig, ToxicityModel
from gapline.sources.files import Manifests


def save_quality(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save a quality model as the latest version in ``folder``."""
    arrays = {"centre": model.centre, **model.network._asdict()}
    _publish_model(
        Manifests(spark, folder),
        "quality",
        arrays,
        {"passage_bytes": model.passage_bytes},
    )


def load_quality(spark: SparkSession, folder: str) -> QualityModel:
    """Load the latest model in ``folder``, which must be a quality model."""
    arrays, settings = _load_latest_model(Manifests(spark, folder), "quality")
    centre = arrays.pop("centre")
    return QualityModel(GatedAttention(**arrays), centre, settings["passage_bytes"])


def save_toxicity(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save a toxicity model as the latest version in ``folder``."""
    arrays = {
        "buckets": model.buckets,
        "weights": model.weights,
        "intercept": np.array(model.intercept),
    }
    _publish_model(Manifests(spark, folder), "toxicity", arrays, asdict(model.config))


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load the latest model in ``folder``, which must be a toxicity model."""
    arrays, settings = _load_latest_model(Manifests(spark, folder), "toxicity")
    config = ToxicityConfig(
        **settings | {"ngram_sizes": tuple(settings["ngram_sizes"])}
    )
    return ToxicityModel(
        arrays["buckets"], arrays["weights"], float(arrays["intercept"]), config
    )


def _publish_model(
    manifests: Manifests,
    kind: str,
    arrays: Mapping[str, np.ndarray],
    settings: dict[str, Any],
) -> None:
    serialized = {
        name: {"dtype": array.dtype.name, "values": array.tolist()}
        for name, array in arrays.items()
    }
    manifests.write(
        manifests.version() + 1,
        {"kind": kind, "settings": settings, "arrays": serialized},
    )


def _load_latest_model(
    manifests: Manifests, kind: str
) -> tuple[dict[str, np.ndarray], dict[str, Any]]:
    version = manifests.version()
    manifest = manifests.read(version) if version else {}
    if manifest.get("kind") != kind:
        raise FileNotFoundError(f"{manifests.folder} has no {kind} model in force")
    arrays = {
        name: np.array(array["values"], array["dtype"])
        for name, array in manifest["arrays"].items()
    }
    return arrays, manifest["settings"]
