"""Ridge and logistic regression on unscaled features.

Features range from small ratios to trillions, so MLlib's gradient-based logistic regression needs
over a thousand passes to converge. Its normal-equation solver is insensitive to feature scale, so
the logistic model is fitted by iteratively reweighted least squares (IRLS), i.e. Newton's method.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.config import ModelConfig
from gapline.features.names import DIRECTION, TARGET
from gapline.functions.numeric import sigmoid
from gapline.ml.preprocess import FEATURES_COL
from gapline.ml.training_set import BALANCED_WEIGHT, TrainingSet

# Newton's method stops once the relative change in the objective is within this tolerance.
_TOLERANCE = 1e-6

# After a step overshoots, the next higher floor damps later steps. The last floor cannot overshoot.
_CURVATURE_FLOORS = (1e-9, 1e-3, 0.25)


@dataclass(frozen=True)
class LinearPredictor:
    """A linear model. If ``log_odds`` is set, a sigmoid converts its predictions to probabilities."""

    name: str
    model: LinearRegressionModel
    log_odds: bool = False

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add prediction column ``output`` to ``df``, which must contain the feature vector."""
        scored_df = self.model.transform(df).withColumnRenamed(
            self.model.getPredictionCol(), output
        )
        return (
            scored_df.withColumn(output, sigmoid(F.col(output)))
            if self.log_odds
            else scored_df
        )

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write the model to a new ``folder`` and return the metadata required by ``load``."""
        self.model.write().session(spark).save(folder)
        return {"name": self.name, "log_odds": self.log_odds}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: Mapping[str, Any]
    ) -> LinearPredictor:
        """Load the model from ``folder`` and the metadata returned by ``save``."""
        return cls(
            model=LinearRegressionModel.read().session(spark).load(folder), **saved
        )


class Ridge(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """An estimator that minimizes the sum of squared errors plus ``penalty`` times the sum of squared coefficients.

    Unlike MLlib's ``regParam``, the definition of this penalty does not depend on the row count or the label scale.
    Features must not be constant.
    """

    penalty = Param(
        Params._dummy(),
        "penalty",
        "the weight of the squared coefficients",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(penalty=ModelConfig.ridge_penalty)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        weighted_df = dataset.select(
            self.getFeaturesCol(), self.getLabelCol(), F.lit(1.0)
        ).toDF(FEATURES_COL, "label", "weight")
        (scale,) = weighted_df.agg(_penalty_scale()).first()
        model = _solve_weighted_ridge(
            weighted_df, self.getOrDefault(self.penalty) * scale
        )
        return model.setFeaturesCol(self.getFeaturesCol()).setPredictionCol(
            self.getPredictionCol()
        )


def fit_ridge(
    train: TrainingSet, config: ModelConfig = ModelConfig()
) -> LinearPredictor:
    """Fit ridge regression on the gap, with ``ridge_penalty`` as the L2 regularization strength."""
    return LinearPredictor(
        "ridge", Ridge(labelCol=TARGET, penalty=config.ridge_penalty).fit(train.rows)
    )


def fit_logistic(
    train: TrainingSet, config: ModelConfig = ModelConfig()
) -> LinearPredictor:
    """Minimize the class-balanced log loss plus ``logistic_penalty / 2`` times the sum of squared coefficients."""

    def compute_newton_state(
        model: LinearRegressionModel | None, min_curvature: float
    ) -> _NewtonState:
        weighted_df = _build_newton_problem(train.rows, model, min_curvature)
        loss, scale = weighted_df.agg(F.sum("loss"), _penalty_scale()).first()
        objective = (
            loss + config.logistic_penalty * model.coefficients.norm(2) ** 2 / 2
            if model
            else math.inf
        )
        return _NewtonState(
            model, objective, weighted_df, config.logistic_penalty * scale
        )

    floors = list(_CURVATURE_FLOORS)
    best = compute_newton_state(None, floors[0])
    for _ in range(config.logistic_max_iterations):
        candidate = compute_newton_state(
            _solve_weighted_ridge(best.problem, best.penalty), floors[0]
        )
        improvement = best.objective - candidate.objective
        if improvement > 0:
            best = candidate
        if abs(improvement) <= _TOLERANCE * max(best.objective, 1):
            break
        if best is not candidate:
            if not (floors := floors[1:]):
                break
            best = compute_newton_state(best.model, floors[0])
    return LinearPredictor("logistic", best.model, log_odds=True)


class _NewtonState(NamedTuple):
    """A model, its objective, and the ridge problem whose solution is the next Newton iterate."""

    model: LinearRegressionModel | None
    objective: float
    problem: DataFrame
    penalty: float


def _build_newton_problem(
    df: DataFrame, model: LinearRegressionModel | None, min_curvature: float
) -> DataFrame:
    """Build the weighted least-squares problem that approximates the log loss around ``model``."""
    scored_df = (
        df.withColumn("prediction", F.lit(0.0))
        if model is None
        else model.transform(df)
    )
    log_odds = F.col("prediction")
    outcome = F.col(DIRECTION)
    weight = F.col(BALANCED_WEIGHT)
    probability = sigmoid(log_odds)
    curvature = F.greatest(probability * (1 - probability), F.lit(min_curvature))
    log_loss = (
        F.log1p(F.exp(-F.abs(log_odds)))
        + F.greatest(log_odds, F.lit(0.0))
        - outcome * log_odds
    )
    return scored_df.select(
        FEATURES_COL,
        (log_odds + (outcome - probability) / curvature).alias("label"),
        (weight * curvature).alias("weight"),
        (weight * log_loss).alias("loss"),
    )


def _penalty_scale() -> Column:
    """Return the factor that converts a penalty on summed errors to MLlib's ``regParam``.

    The conversion is needed because MLlib averages the errors and standardizes the label.
    """
    weight, label = F.col("weight"), F.col("label")
    total_weight = F.sum(weight)
    variance = (
        F.sum(weight * label * label) / total_weight
        - (F.sum(weight * label) / total_weight) ** 2
    )
    return F.sqrt(F.greatest(variance, F.lit(0.0))) / total_weight


def _solve_weighted_ridge(
    weighted_df: DataFrame, penalty: float
) -> LinearRegressionModel:
    return LinearRegression(
        regParam=penalty, standardization=False, solver="normal", weightCol="weight"
    ).fit(weighted_df)
