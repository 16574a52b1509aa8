"""Preprocessing stages for a ``pyspark.ml.Pipeline``.

Each stage maps one vector column to another, so it can be combined with built-in MLlib stages, tuned through
its ``Param``s, and saved with its pipeline. Missing values are NaN, matching ``VectorAssembler`` with
``handleInvalid="keep"``. Feature names are propagated through column metadata.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import compress
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gapline.config import PreprocessConfig
from gapline.operators.ranks import exact_quantiles, sketched_quantiles

# The vector columns added by ``preprocessing_stages``, in order.
RAW = "raw_vector"
PLAUSIBLE = "plausible_vector"
CLAMPED = "clamped_vector"
INPUTS = "input_vector"


def preprocessing_stages(
    features: Sequence[str], config: PreprocessConfig = PreprocessConfig()
) -> list[Params]:
    """Return the stages that transform the numeric ``features`` columns into the ``INPUTS`` vector."""
    exact = config.exact_quantiles
    return [
        VectorAssembler(inputCols=list(features), outputCol=RAW, handleInvalid="keep"),
        ExtremeValueRemover(
            inputCol=RAW, outputCol=PLAUSIBLE, maxMagnitude=config.max_magnitude
        ),
        Winsorizer(
            inputCol=PLAUSIBLE,
            outputCol=CLAMPED,
            tailShare=config.tail_share,
            exact=exact,
        ),
        MedianImputer(inputCol=CLAMPED, outputCol=INPUTS, exact=exact),
    ]


def get_vector_feature_names(df: DataFrame, column: str) -> list[str]:
    """Return the feature names of a vector column. Unnamed features default to ``<column>_<index>``."""
    ml_attr = df.schema[column].metadata.get("ml_attr", {})
    size = (
        ml_attr["num_attrs"]
        if "num_attrs" in ml_attr
        else len(df.select(column).first()[0])
    )
    names_by_index = {
        attr["idx"]: attr.get("name")
        for group in ml_attr.get("attrs", {}).values()
        for attr in group
    }
    return [names_by_index.get(index) or f"{column}_{index}" for index in range(size)]


def explode_vector(df: DataFrame, column: str, *id_cols: str) -> DataFrame:
    """Explode a vector column into one row per element, with ``id_cols``, ``input_name`` and ``value``."""
    names = F.lit(get_vector_feature_names(df, column)).alias("input_name")
    return df.select(
        *id_cols,
        F.inline(F.arrays_zip(names, vector_to_array(F.col(column)).alias("value"))),
    )


class _VectorStage(
    HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for stages that store all settings and fitted state as ``Param``s so they can be saved."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _names(self, df: DataFrame) -> list[str]:
        return get_vector_feature_names(df, self.getInputCol())

    def _values(self) -> Column:
        return vector_to_array(F.col(self.getInputCol()))

    def _with_output(
        self, df: DataFrame, values: Column, names: Sequence[str]
    ) -> DataFrame:
        attrs = [{"idx": index, "name": name} for index, name in enumerate(names)]
        metadata = {"ml_attr": {"num_attrs": len(names), "attrs": {"numeric": attrs}}}
        return df.withColumn(self.getOutputCol(), array_to_vector(values)).withMetadata(
            self.getOutputCol(), metadata
        )


class _QuantileLearner(_VectorStage):
    """Base class for estimators that compute per-feature quantiles."""

    exact = Param(
        Params._dummy(),
        "exact",
        "whether quantiles are exact or sketched",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(exact=PreprocessConfig.exact_quantiles)

    def _quantiles(
        self, df: DataFrame, levels: Mapping[str, float]
    ) -> list[Row | None]:
        """Return the count ``n`` and quantiles of each feature's finite values, or ``None`` if it has none."""
        finite_df = df.select(
            F.posexplode(self._values()).alias("index", "value")
        ).filter(F.abs("value") < math.inf)
        quantile_fn = (
            exact_quantiles if self.getOrDefault(self.exact) else sketched_quantiles
        )
        stats_by_index = {
            row["index"]: row
            for row in quantile_fn(finite_df, ["index"], "value", levels).collect()
        }
        return [stats_by_index.get(index) for index in range(len(self._names(df)))]


class ExtremeValueRemover(Transformer, _VectorStage):
    """Replaces infinities and values with magnitude strictly above ``maxMagnitude`` with NaN."""

    maxMagnitude = Param(
        Params._dummy(),
        "maxMagnitude",
        "the largest plausible magnitude",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(maxMagnitude=PreprocessConfig.max_magnitude)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        limit = min(self.getOrDefault(self.maxMagnitude), math.nextafter(math.inf, 0))
        cleaned = F.transform(
            self._values(),
            lambda value: F.when(F.abs(value) <= limit, value).otherwise(math.nan),
        )
        return self._with_output(dataset, cleaned, self._names(dataset))


class Winsorizer(Estimator, _QuantileLearner):
    """Fits per-feature bounds at the ``tailShare`` and ``1 - tailShare`` quantiles, linearly interpolated."""

    tailShare = Param(
        Params._dummy(),
        "tailShare",
        "the share to clamp at either end",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(tailShare=PreprocessConfig.tail_share)

    def _fit(self, dataset: DataFrame) -> WinsorizerModel:
        tail_share = self.getOrDefault(self.tailShare)
        if not 0 <= tail_share <= 0.5:
            raise ValueError(
                f"The share of a tail must be between 0 and 0.5, not {tail_share}"
            )
        feature_stats = self._quantiles(
            dataset, {"lo": tail_share, "hi": 1 - tail_share}
        )
        bounds = [
            [row.lo, row.hi] if row else [-math.inf, math.inf] for row in feature_stats
        ]
        return self._copyValues(WinsorizerModel(bounds=bounds))


class WinsorizerModel(Model, _VectorStage):
    """Clamps each feature to its fitted ``bounds``, preserving missing values."""

    tailShare = Winsorizer.tailShare
    bounds = Param(
        Params._dummy(),
        "bounds",
        "the least and greatest of each value",
        TypeConverters.toListListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def clamp(value: Column, bounds: Column) -> Column:
            return F.when(F.isnan(value), value).otherwise(
                F.least(F.greatest(value, bounds[0]), bounds[1])
            )

        bounds = F.array(*map(_double_array_literal, self.getOrDefault(self.bounds)))
        return self._with_output(
            dataset, F.zip_with(self._values(), bounds, clamp), self._names(dataset)
        )


class MedianImputer(Estimator, _QuantileLearner):
    """Computes per-feature medians and, with ``addIndicators``, records which features have missing values."""

    addIndicators = Param(
        Params._dummy(),
        "addIndicators",
        "whether to flag what was filled",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(addIndicators=True)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        feature_stats = self._quantiles(dataset, {"median": 0.5})
        flagged = []
        if self.getOrDefault(self.addIndicators):
            n_rows = dataset.count()
            flagged = [
                index
                for index, row in enumerate(feature_stats)
                if (row.n if row else 0) < n_rows
            ]
        medians = [row.median if row else math.nan for row in feature_stats]
        return self._copyValues(MedianImputerModel(medians=medians, flagged=flagged))


class MedianImputerModel(Model, _VectorStage):
    """Imputes missing values with ``medians``, then appends a 0/1 missing indicator for each ``flagged`` index.

    A feature that was entirely missing during fitting has no median. It is dropped, and its indicator is always 1.
    """

    medians = Param(
        Params._dummy(),
        "medians",
        "the median of each value, or NaN",
        TypeConverters.toListFloat,
    )
    flagged = Param(
        Params._dummy(),
        "flagged",
        "the indices that get an indicator",
        TypeConverters.toListInt,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self._names(dataset)
        medians = self.getOrDefault(self.medians)
        flagged = self.getOrDefault(self.flagged)

        def impute(value: Column, median: Column) -> Column:
            return F.when(~F.isnan(median), F.nanvl(value, median))

        def flag_missing(value: Column, median: Column) -> Column:
            return (F.isnan(value) | F.isnan(median)).cast("double")

        imputed = F.array_compact(
            F.zip_with(self._values(), _double_array_literal(medians), impute)
        )
        indicators = F.filter(
            F.zip_with(self._values(), _double_array_literal(medians), flag_missing),
            lambda _, index: index.isin(flagged),
        )
        retained_names = compress(names, (not math.isnan(median) for median in medians))
        return self._with_output(
            dataset,
            F.concat(imputed, indicators),
            [*retained_names, *(f"missing_{names[i]}" for i in flagged)],
        )


def _double_array_literal(values: Sequence[float]) -> Column:
    """Build an array literal in one JVM call. Casting from strings avoids special-casing NaN and infinities."""
    return F.expr(
        f"CAST(array({', '.join(repr(str(value)) for value in values)}) AS array<double>)"
    )
