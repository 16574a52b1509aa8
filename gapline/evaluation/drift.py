"""Feature drift relative to the training split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.config import PreprocessConfig
from gapline.features.names import FEATURES
from gapline.ml.split import TRAIN
from gapline.operators.ranks import cumulative_counts
from gapline.operators.reshape import build_label_grid, create_small_dataframe, to_long

# Critical value of the two-sample Kolmogorov-Smirnov test at the 1% significance level.
DRIFT_CRITICAL_VALUE = 1.63

# Round values to this many decimals so that floating-point noise does not register as drift.
_DECIMALS = 9

_SCHEMA = (
    "feature string, quarter_start date, n_present bigint, missing_share double, train_present bigint,"
    " train_missing_share double, ks double, is_drifted boolean"
)


def compute_quarterly_drift(
    events: DataFrame,
    features: Sequence[str] = FEATURES,
    config: PreprocessConfig = PreprocessConfig(),
) -> DataFrame:
    """Compute drift from the training split for each raw feature and post-training calendar quarter.

    ``ks`` is the exact Kolmogorov-Smirnov distance between the non-missing values of the two samples, or NULL if
    either has none. Values whose magnitude exceeds ``config.max_magnitude`` count as missing. All quarters share
    one ranking per feature, which avoids duplicating the training events per quarter or sorting them in one task.
    """
    quarter = F.col("quarter")
    with_quarter = events.withColumn(
        "quarter", F.when(F.col("split") != TRAIN, F.trunc("date", "quarter"))
    )
    n_events = dict(with_quarter.groupBy("quarter").count().collect())
    n_train = n_events.pop(None, 0)
    quarters = {
        f"quarter{index}": start for index, start in enumerate(sorted(n_events))
    }
    if not quarters:
        return create_small_dataframe(events.sparkSession, [], _SCHEMA)

    valid_values = to_long(with_quarter, ["quarter"], features, "feature").filter(
        F.abs("value") <= config.max_magnitude
    )
    counts = {
        sample: F.count_if(quarter.eqNullSafe(start))
        for sample, start in {TRAIN: None, **quarters}.items()
    }
    ranked = cumulative_counts(
        valid_values.withColumn("value", F.round("value", _DECIMALS)),
        ["feature"],
        "value",
        **counts,
    )

    def empirical_cdf(sample: str) -> Column:
        return F.try_divide(
            F.col(f"{sample}_below") + F.col(sample), F.col(f"{sample}_total")
        )

    distances = (
        F.max(F.abs(empirical_cdf(sample) - empirical_cdf(TRAIN))).alias(f"{sample}_ks")
        for sample in quarters
    )
    feature_stats = ranked.groupBy("feature").agg(
        *(F.sum(sample).alias(sample) for sample in counts), *distances
    )
    all_feature_stats = build_label_grid(events.sparkSession, feature=features).join(
        feature_stats, "feature", "left"
    )

    def build_drift_struct(sample: str) -> Column:
        n_present = F.zeroifnull(sample)
        train_present = F.zeroifnull(TRAIN)
        ks = F.col(f"{sample}_ks")
        sample_size_factor = F.sqrt(
            F.try_divide(F.lit(1), n_present) + F.try_divide(F.lit(1), train_present)
        )
        return F.struct(
            F.lit(quarters[sample]).alias("quarter_start"),
            n_present.alias("n_present"),
            (1 - n_present / n_events[quarters[sample]]).alias("missing_share"),
            train_present.alias("train_present"),
            (1 - F.try_divide(train_present, F.lit(n_train))).alias(
                "train_missing_share"
            ),
            ks.alias("ks"),
            F.coalesce(
                ks > DRIFT_CRITICAL_VALUE * sample_size_factor, F.lit(False)
            ).alias("is_drifted"),
        )

    return all_feature_stats.select(
        "feature", F.inline(F.array(*map(build_drift_struct, quarters)))
    )
