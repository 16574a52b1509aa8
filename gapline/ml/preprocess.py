"""Convert raw features to model inputs, using statistics computed on the training set only.

Each feature is clamped to its training quantiles. Missing or implausibly large values are imputed with the
training median, and features that had such values in the training set also get a 0/1 missing indicator.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.config import PreprocessConfig
from gapline.features.names import DATED_FEATURES, FEATURES
from gapline.operators.ranks import exact_quantiles, sketched_quantiles
from gapline.operators.reshape import build_label_grid, to_long

FEATURES_COL = "features"


def feature_names(config: PreprocessConfig) -> tuple[str, ...]:
    """Return the names of the features used by the models, in order."""
    return FEATURES if config.use_snapshots else DATED_FEATURES


def feature_statistics(
    train_df: DataFrame, features: Sequence[str], config: PreprocessConfig
) -> DataFrame:
    """Return one row per feature with ``n_present, n_missing, lo, hi, median, has_indicator``.

    Clamping both tails equally does not change the median, so all three quantiles are computed together.
    """
    valid_df = to_long(train_df, [], features, "feature").filter(
        F.abs("value") <= config.max_magnitude
    )
    probabilities = {
        "lo": config.tail_share,
        "hi": 1 - config.tail_share,
        "median": 0.5,
    }
    quantile_fn = exact_quantiles if config.exact_quantiles else sketched_quantiles
    n_missing = train_df.count() - F.zeroifnull("n")
    return (
        build_label_grid(train_df.sparkSession, feature=features)
        .join(
            quantile_fn(valid_df, ["feature"], "value", probabilities),
            "feature",
            "left",
        )
        .select(
            "feature",
            F.zeroifnull("n").alias("n_present"),
            n_missing.alias("n_missing"),
            *probabilities,
            (n_missing > 0).alias("has_indicator"),
        )
    )


@dataclass(frozen=True)
class FeatureStatistics:
    """Training statistics for one feature. The quantiles are ``None`` if all of its values were missing."""

    feature: str
    lo: float | None
    hi: float | None
    median: float | None
    has_indicator: bool


class _ModelInput(NamedTuple):
    """A model input: ``feature`` clamped to ``[lo, hi]``, with missing values replaced by ``if_missing``."""

    name: str
    feature: str
    lo: float
    hi: float
    if_missing: float


@dataclass(frozen=True)
class Preprocessing:
    """A fitted preprocessor holding per-feature statistics, in model order."""

    statistics: tuple[FeatureStatistics, ...]
    max_magnitude: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        config: PreprocessConfig = PreprocessConfig(),
        features: Sequence[str] | None = None,
    ) -> Preprocessing:
        """Compute the feature statistics from ``train_df``."""
        features = features or feature_names(config)
        stats_rows = (
            feature_statistics(train_df, features, config)
            .drop("n_present", "n_missing")
            .collect()
        )
        stats_by_name = {
            row.feature: FeatureStatistics(**row.asDict()) for row in stats_rows
        }
        return cls(
            tuple(stats_by_name[name] for name in features), config.max_magnitude
        )

    @classmethod
    def from_dict(
        cls, saved: Mapping[str, Any], features: Sequence[str]
    ) -> Preprocessing:
        """Deserialize the output of ``dataclasses.asdict``, ordering the statistics to match ``features``."""
        stats_by_name = {
            stats["feature"]: FeatureStatistics(**stats)
            for stats in saved["statistics"]
        }
        return cls(
            tuple(stats_by_name[name] for name in features), saved["max_magnitude"]
        )

    @property
    def features(self) -> list[str]:
        """The raw feature names, in model order."""
        return [stats.feature for stats in self.statistics]

    @property
    def n_inputs(self) -> int:
        """The number of model inputs: clamped features plus missing indicators."""
        return len(self._inputs())

    def without(self, features: Collection[str]) -> Preprocessing:
        """Return a copy that excludes ``features``. Features are fitted independently, so no refit is needed."""
        remaining_stats = tuple(
            stats for stats in self.statistics if stats.feature not in features
        )
        return Preprocessing(remaining_stats, self.max_magnitude)

    def to_inputs(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the model inputs in long format, with ``keep_cols``, ``input_name`` and ``value``."""
        inputs = self._inputs()
        names = F.lit([spec.name for spec in inputs]).alias("input_name")
        return df.select(
            *keep_cols,
            F.inline(
                F.arrays_zip(names, self._values(inputs, df.columns).alias("value"))
            ),
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column. Features are resolved by name, and absent columns are treated as missing.

        Constant inputs are dropped because they carry no information and would make the linear systems singular.
        """
        non_constant_inputs = [
            spec for spec in self._inputs() if not spec.lo == spec.hi == spec.if_missing
        ]
        return df.withColumn(
            FEATURES_COL, array_to_vector(self._values(non_constant_inputs, df.columns))
        )

    def _inputs(self) -> list[_ModelInput]:
        """List the clamped features, then the indicators. An indicator is always 1 if there were no training values."""
        clamped, indicators = [], []
        for stats in self.statistics:
            if stats.median is not None:
                clamped.append(
                    _ModelInput(
                        stats.feature, stats.feature, stats.lo, stats.hi, stats.median
                    )
                )
            if stats.has_indicator:
                if_present = float(stats.median is None)
                indicators.append(
                    _ModelInput(
                        f"missing_{stats.feature}",
                        stats.feature,
                        if_present,
                        if_present,
                        1.0,
                    )
                )
        return clamped + indicators

    def _values(
        self, inputs: Sequence[_ModelInput], available_cols: Sequence[str]
    ) -> Column:
        """Clamp and impute all inputs with a single ``zip_with``.

        A separate expression per input would generate too much code for the JVM to optimize.
        """
        values_sql = ", ".join(
            (
                f"double(`{spec.feature}`)"
                if spec.feature in available_cols
                else "double(NULL)"
            )
            for spec in inputs
        )
        params_sql = ", ".join(
            f"array({spec.lo!r}D, {spec.hi!r}D, {spec.if_missing!r}D)"
            for spec in inputs
        )

        def clamp_or_impute(value: Column, params: Column) -> Column:
            clamped = F.least(F.greatest(value, params[0]), params[1])
            return F.when(F.abs(value) <= self.max_magnitude, clamped).otherwise(
                params[2]
            )

        return F.zip_with(
            F.expr(f"array({values_sql})"),
            F.expr(f"array({params_sql})"),
            clamp_or_impute,
        )
