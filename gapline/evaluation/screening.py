"""Univariate screening of raw features against the target gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.features.names import FEATURES, TARGET
from gapline.functions.aggregates import correlation
from gapline.operators.reshape import to_long

# Correlations that agree to this many decimals rank as a tie.
_RANKING_DECIMALS = 9

# Each class is summarized by this many evenly spaced quantiles, with a relative rank error of at most
# 1 / _AUC_ACCURACY. This bounds the AUC error by 1 / _AUC_QUANTILES + 2 / _AUC_ACCURACY = 0.005.
_AUC_QUANTILES = 250
_AUC_ACCURACY = 2000


def compute_target_correlations(
    events: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's Pearson correlation with the target and rank by absolute value."""
    correlations = (
        to_long(events, [TARGET], features, "feature")
        .groupBy("feature")
        .agg(
            F.count("value").alias("n_pairs"),
            correlation(F.col("value"), F.col(TARGET)).alias("corr"),
        )
    )
    # Only one row per feature remains, so an unpartitioned window is safe.
    rank_window = Window.orderBy(
        F.round(F.abs("corr"), _RANKING_DECIMALS).desc_nulls_last(), "feature"
    )
    return correlations.withColumn("corr_rank", F.row_number().over(rank_window))


def compute_approx_auc(
    events: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate each feature's ROC AUC for an upward gap in a single pass, without sorting."""
    quantile_levels = F.lit(
        [(index + 0.5) / _AUC_QUANTILES for index in range(_AUC_QUANTILES)]
    )
    is_up = F.col(TARGET) > 0
    positive = F.when(is_up, F.col("value"))
    negative = F.when(~is_up, F.col("value"))
    sketches = (
        to_long(events, [TARGET], features, "feature")
        .groupBy("feature")
        .agg(
            F.count(positive).alias("n_positive"),
            F.count(negative).alias("n_negative"),
            F.percentile_approx(positive, quantile_levels, _AUC_ACCURACY).alias(
                "positives"
            ),
            F.percentile_approx(negative, quantile_levels, _AUC_ACCURACY).alias(
                "negatives"
            ),
        )
    )

    def add_concordant_pairs(acc: Column, value: Column) -> Column:
        n_below = F.array_size(F.filter("negatives", lambda x: x < value))
        n_tied = F.array_size(F.filter("negatives", lambda x: x == value))
        return acc + n_below + n_tied / 2

    auc = F.aggregate("positives", F.lit(0.0), add_concordant_pairs) / _AUC_QUANTILES**2
    return sketches.select(
        "feature", "n_positive", "n_negative", auc.alias("approx_auc")
    )
