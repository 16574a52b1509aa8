"""Build the table of event features and targets, and update it incrementally as prices and reports arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.config import FeatureConfig
from gapline.features.events import build_event_features
from gapline.features.names import FEATURES, RATING_FEATURES, TARGET
from gapline.operators.joins import select_distinct_keys
from gapline.plans.load import build_price_updates, build_report_updates
from gapline.schemas import DAILY_PRICES, EARNINGS_CALENDAR, SYMBOLS, Table
from gapline.sources.store import Store, Transaction
from gapline.sources.tables import SymbolSubset

_INTEGER_COLUMNS = (
    "eps_pos",
    "rev_pos",
    "eps_ttm_pos",
    "days_since_earn",
    *RATING_FEATURES,
)
_VALUE_COLUMNS = ("pre_close", "open", "close", *FEATURES, TARGET)

TRAINING_EVENTS = Table(
    name="training_events",
    key=("symbol", "date"),
    columns={
        "symbol": "string",
        "date": "date",
        **{
            name: "int" if name in _INTEGER_COLUMNS else "double"
            for name in _VALUE_COLUMNS
        },
    },
)

# Relative tolerance for treating two values as equal. It acts as an absolute tolerance for magnitudes below 1.
_TOLERANCE = 1e-6


def build_training_table(store: Store, config: FeatureConfig = FeatureConfig()) -> None:
    """Fully rebuild the training table. Required whenever another loader has changed one of its inputs."""
    with store.transaction() as transaction:
        transaction.replace(
            {TRAINING_EVENTS: build_event_features(transaction, config)}
        )


def apply_arrivals(
    store: Store,
    feed: DataFrame,
    responses: DataFrame,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Upsert the price feed and landed reports, update the training table, and return its diff (see ``diff_events``).

    All three tables are committed atomically.
    """
    with store.transaction() as transaction:
        return stage_arrivals(transaction, feed, responses, config)


def stage_arrivals(
    transaction: Transaction,
    feed: DataFrame,
    responses: DataFrame,
    config: FeatureConfig,
) -> DataFrame:
    """Like ``apply_arrivals``, but stage the changes in an existing transaction.

    The table is built first if it does not exist. An event depends only on its own symbol, so only symbols with
    incoming data are recomputed and diffed. Events of other symbols are never shuffled.
    """
    if not transaction.parts(TRAINING_EVENTS):
        transaction.replace(
            {TRAINING_EVENTS: build_event_features(transaction, config)}
        )
    old_df = transaction.read(TRAINING_EVENTS)
    bars = transaction.upsert(DAILY_PRICES, build_price_updates(feed))
    reports = transaction.upsert(
        EARNINGS_CALENDAR, build_report_updates(responses, transaction.read(SYMBOLS))
    )
    actions = bars.select("symbol", "action").unionByName(
        reports.select("symbol", "action")
    )
    affected_symbols = select_distinct_keys(
        actions.filter(F.col("action") != "kept"), "symbol"
    )
    recomputed_df = TRAINING_EVENTS.conform(
        build_event_features(SymbolSubset(transaction, affected_symbols), config)
    )
    transaction.replace(
        {
            TRAINING_EVENTS: recomputed_df.unionByName(
                old_df.join(affected_symbols, "symbol", "left_anti")
            )
        }
    )

    new_df = transaction.read(TRAINING_EVENTS)
    targets = (F.col(TARGET).alias(name) for name in ("old_target", "new_target"))
    unaffected_df = new_df.join(affected_symbols, "symbol", "left_anti").select(
        *TRAINING_EVENTS.key, *targets
    )
    diff_df = diff_events(
        *(df.join(affected_symbols, "symbol", "left_semi") for df in (old_df, new_df))
    )
    return diff_df.unionByName(
        unaffected_df.withColumn("action", F.lit("kept")), allowMissingColumns=True
    )


def diff_events(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each event in either table with its ``action``, ``changed`` columns if updated, and old and new target."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        values = F.array(*_VALUE_COLUMNS).cast("array<double>")
        return df.select(
            *TRAINING_EVENTS.key,
            values.alias(name),
            F.col(TARGET).alias(f"{name}_target"),
        )

    def has_changed(before: Column, after: Column) -> Column:
        scale = F.greatest(F.lit(1.0), F.abs(before), F.abs(after))
        return F.coalesce(
            F.abs(before - after) > _TOLERANCE * scale, F.lit(True)
        ) & ~before.eqNullSafe(after)

    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(TRAINING_EVENTS.key), "full"
    )
    changed_columns = F.zip_with(
        F.zip_with("old", "new", has_changed),
        F.lit(list(_VALUE_COLUMNS)),
        lambda flag, name: F.when(flag, name),
    )
    diff_df = joined_df.withColumn(
        "changed", F.nullif(F.array_join(changed_columns, ","), F.lit(""))
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("changed").isNotNull(), "updated")
        .otherwise("kept")
    )
    return diff_df.select(
        *TRAINING_EVENTS.key,
        action.alias("action"),
        "changed",
        "old_target",
        "new_target",
    )
