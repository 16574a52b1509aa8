"""Evaluation metrics for direction and gap predictions, and model selection.

The input is one row per model and event: ``model, split``, the target, and ``prob_up`` or
``expected_ret``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.features.names import TARGET
from gapline.functions.aggregates import correlation, fraction_where, varies
from gapline.ml.split import SPLITS, VALIDATION
from gapline.operators.ranks import cumulative_counts
from gapline.operators.reshape import union_by_name

CLASSIFICATION, REGRESSION = "cls", "reg"

_GROUP_COLUMNS = ("model", "split")


def compute_direction_metrics(predictions: DataFrame) -> DataFrame:
    """Compute confusion matrix counts, accuracy, positive-class F1 and exact ROC AUC.

    A probability of at least 0.5 predicts an upward gap. Tied probabilities get half weight in the AUC,
    which is NULL when only one class is present.
    """
    is_up = F.col(TARGET) > 0
    ranked = cumulative_counts(
        predictions,
        _GROUP_COLUMNS,
        "prob_up",
        up=F.count_if(is_up),
        down=F.count_if(~is_up),
    )

    def count_events(outcome: str, predicted_up: bool) -> Column:
        return F.sum(
            F.when((F.col("prob_up") >= 0.5) == predicted_up, F.col(outcome)).otherwise(
                0
            )
        )

    tp = count_events("up", True)
    fp = count_events("down", True)
    fn = count_events("up", False)
    tn = count_events("down", False)
    concordant_pairs = F.sum(F.col("up") * (F.col("down_below") + F.col("down") / 2))
    return ranked.groupBy(*_GROUP_COLUMNS).agg(
        (tp + fp + fn + tn).alias("n_events"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        ((tp + tn) / (tp + fp + fn + tn)).alias("acc"),
        F.zeroifnull(F.try_divide(2 * tp, 2 * tp + fp + fn)).alias("f1"),
        F.try_divide(concordant_pairs, (tp + fn).cast("double") * (fp + tn)).alias(
            "auc"
        ),
    )


def compute_gap_metrics(predictions: DataFrame) -> DataFrame:
    """Compute MAE, R-squared and correlation. For a constant target, R-squared is 1 for a perfect fit, else 0."""
    actual = F.col(TARGET)
    predicted = F.col("expected_ret")
    abs_error = F.abs(predicted - actual)
    r_squared = 1 - F.try_divide(F.avg(abs_error * abs_error), F.var_pop(actual))
    return predictions.groupBy(*_GROUP_COLUMNS).agg(
        F.count("*").alias("n_events"),
        F.avg(abs_error).alias("mae"),
        F.when(varies(actual), r_squared)
        .otherwise((F.max(abs_error) == 0).cast("double"))
        .alias("r2"),
        correlation(predicted, actual).alias("corr"),
    )


def combine_task_metrics(
    direction_predictions: DataFrame, gap_predictions: DataFrame
) -> DataFrame:
    """Union the classification and regression metrics, labeled by ``task``."""
    return union_by_name(
        [
            compute_direction_metrics(direction_predictions).withColumn(
                "task", F.lit(CLASSIFICATION)
            ),
            compute_gap_metrics(gap_predictions).withColumn("task", F.lit(REGRESSION)),
        ]
    )


def rank_models(metrics: DataFrame, model_order: Sequence[str]) -> DataFrame:
    """Rank the models within each task by highest AUC or lowest MAE on the validation split.

    NULL scores rank last, and ties go to the model listed first in ``model_order``.
    """
    is_classifier = F.col("task") == CLASSIFICATION
    score = F.when(is_classifier, F.col("auc")).otherwise(F.col("mae"))
    scores = metrics.groupBy("task", "model").agg(
        *(
            F.max(F.when(F.col("split") == split, score)).alias(f"{split}_score")
            for split in SPLITS
        )
    )
    signed_score = F.when(is_classifier, 1).otherwise(-1) * F.col(f"{VALIDATION}_score")
    tiebreaker = F.array_position(F.lit(list(model_order)), F.col("model"))
    rank = F.row_number().over(
        Window.partitionBy("task").orderBy(signed_score.desc_nulls_last(), tiebreaker)
    )
    return scores.withColumns({f"{VALIDATION}_rank": rank, "is_best": rank == 1})


def describe_splits(events: DataFrame) -> DataFrame:
    """Summarize the size, date range and target distribution of each split."""
    return events.groupBy("split").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        fraction_where(F.col(TARGET) > 0).alias("up_share"),
        F.avg(TARGET).alias("mean_gap"),
        F.stddev_samp(TARGET).alias("std_gap"),
    )
