"""Calibrate classifier probabilities to the observed frequency of upward gaps.

A class-balanced classifier ranks events well, but is trained as if both directions were equally likely.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.features.names import DIRECTION
from gapline.ml.split import VALIDATION, only
from gapline.session import materialize


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression on the direction label that maps ``prob_up`` to ``calibrated_prob``.

    The model interpolates linearly between the probabilities in ``scored`` and is constant outside their range.
    MLlib pools adjacent violators within each sorted partition, so only the resulting breakpoints are collected.
    """
    if scored.isEmpty():
        raise ValueError("A calibration needs at least one scored event")
    return IsotonicRegression(
        featuresCol="prob_up", labelCol=DIRECTION, predictionCol="calibrated_prob"
    ).fit(scored)


def calibrate_on_validation(scored: DataFrame) -> DataFrame:
    """Add ``calibrated_prob``, fitted on the validation split only, and the Brier scores of each row's split.

    ``raw_brier`` and ``calibrated_brier`` are the mean squared errors of the two probabilities. The forward split
    shows whether the calibration generalizes out of sample.
    """
    scored = materialize(scored)
    calibrated = fit_calibration(only(scored, VALIDATION)).transform(scored)
    brier_aggs = (
        F.avg((F.col(prob_col) - F.col(DIRECTION)) ** 2).alias(name)
        for name, prob_col in (
            ("raw_brier", "prob_up"),
            ("calibrated_brier", "calibrated_prob"),
        )
    )
    brier_by_split = F.broadcast(calibrated.groupBy("split").agg(*brier_aggs))
    return calibrated.join(brier_by_split, "split").select(
        *calibrated.columns, "raw_brier", "calibrated_brier"
    )
