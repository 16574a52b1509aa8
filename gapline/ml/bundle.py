"""A classifier and a regressor bundled with everything needed to score raw features."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gapline.config import Config
from gapline.features.names import TARGET, TARGET_KEY
from gapline.ml.boosting import BoostedPredictor
from gapline.ml.forests import ForestPredictor
from gapline.ml.large_boosting import LargeBoostedPredictor
from gapline.ml.large_forests import LargeForestPredictor
from gapline.ml.linear import LinearPredictor
from gapline.ml.predictor import Predictor
from gapline.ml.preprocess import FEATURES_COL, Preprocessing
from gapline.session import run_concurrently
from gapline.sources.files import Manifests

_ROLES = ("classifier", "regressor")
_PREDICTOR_TYPES = {
    predictor_class.__name__: predictor_class
    for predictor_class in (
        LinearPredictor,
        BoostedPredictor,
        LargeBoostedPredictor,
        ForestPredictor,
        LargeForestPredictor,
    )
}


@dataclass(frozen=True)
class ModelBundle:
    """A fitted classifier and regressor, their preprocessing and the config used to build their features."""

    preprocessing: Preprocessing
    classifier: Predictor
    regressor: Predictor
    config: Config = Config()
    target_col: str = TARGET

    def score(
        self, rows: DataFrame, prefix: str = "", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``prob_up`` and ``expected_ret`` predictions to rows of raw features, without refitting.

        Large forests materialize and shuffle the rows they score, so pass ``keep`` to prune unneeded columns.
        """
        features_df = self.preprocessing.with_vector(rows)
        scored_df = self.classifier.predict(
            features_df if keep is None else features_df.select(*keep, FEATURES_COL),
            f"{prefix}prob_up",
        )
        return self.regressor.predict(scored_df, f"{prefix}expected_ret").drop(
            FEATURES_COL
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new bundle version to ``folder``. Readers see the previous version until the manifest is written."""
        models_dir = f"models-{uuid.uuid4().hex}"

        def save_model(role: str) -> dict[str, Any]:
            model = getattr(self, role)
            return {
                "kind": type(model).__name__,
                "saved": model.save(spark, f"{folder}/{models_dir}/{role}"),
            }

        manifest = {
            "target_key": TARGET_KEY,
            "target_col": self.target_col,
            "feature_cols": self.preprocessing.features,
            "best_cls_name": self.classifier.name,
            "best_reg_name": self.regressor.name,
            "models": models_dir,
            **dict(zip(_ROLES, run_concurrently(spark, save_model, _ROLES))),
            "config": asdict(self.config),
            "preprocessing": asdict(self.preprocessing),
        }
        manifest_log = Manifests(spark, folder)
        manifest_log.write(manifest_log.version() + 1, manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelBundle:
        """Load the latest bundle version from ``folder``."""
        manifest_log = Manifests(spark, folder)
        if not (version := manifest_log.version()):
            raise FileNotFoundError(f"No models have been saved to {folder}")
        manifest = manifest_log.read(version)

        def load_model(role: str) -> Predictor:
            entry = manifest[role]
            return _PREDICTOR_TYPES[entry["kind"]].load(
                spark, f"{folder}/{manifest['models']}/{role}", entry["saved"]
            )

        return cls(
            Preprocessing.from_dict(
                manifest["preprocessing"], manifest["feature_cols"]
            ),
            *run_concurrently(spark, load_model, _ROLES),
            config=Config.from_dict(manifest["config"]),
            target_col=manifest["target_col"],
        )
