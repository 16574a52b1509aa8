"""Log the saved models' predictions for events that arrive after training, and track their performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapline.features.names import TARGET
from gapline.ml.bundle import ModelBundle
from gapline.plans.training_table import TRAINING_EVENTS, stage_arrivals
from gapline.schemas import Table
from gapline.session import materialize
from gapline.sources.store import Store
from gapline.sources.tables import TableSource

PREDICTION_LOG = Table(
    name="prediction_log",
    key=TRAINING_EVENTS.key,
    columns={
        "symbol": "string",
        "date": "date",
        "prob_up": "double",
        "expected_ret": "double",
    },
    newest_by=("date",),
)


def track_arrivals(
    store: Store, feed: DataFrame, responses: DataFrame, model_folder: str
) -> DataFrame:
    """Apply incoming data, log a prediction for each new event, and return the result of ``build_track_record``.

    No models are refitted. The log and the event table are committed atomically, so an interrupted run cannot
    lose an event. An event's first prediction is never overwritten.
    """
    bundle = ModelBundle.load(store.spark, model_folder)
    join_keys = list(PREDICTION_LOG.key)
    with store.transaction() as transaction:
        changes = stage_arrivals(transaction, feed, responses, bundle.config.features)
        # Inserted events have no old target. Checking that first skips the feature comparison for most other events.
        is_inserted = F.col("old_target").isNull() & (F.col("action") == "inserted")
        inserted = changes.filter(is_inserted).join(
            transaction.read(PREDICTION_LOG), join_keys, "left_anti"
        )
        unlogged_events = materialize(
            transaction.read(TRAINING_EVENTS).join(inserted, join_keys, "left_semi")
        )
        if not unlogged_events.isEmpty():
            transaction.merge(PREDICTION_LOG, bundle.score(unlogged_events))
    return build_track_record(store)


def build_track_record(source: TableSource) -> DataFrame:
    """Return each logged prediction with its currently known gap and the cumulative metrics as of its date.

    A prediction is 'pending' until its event has a target, and 'settled' from then on. ``n_settled``,
    ``running_acc`` and ``running_mae`` cover the settled predictions of all symbols up to and including the date.
    """
    join_keys = list(PREDICTION_LOG.key)
    target, is_hit = F.col(TARGET), F.col("is_hit")
    outcomes = (
        source.read(PREDICTION_LOG)
        .join(
            source.read(TRAINING_EVENTS).select(*join_keys, TARGET), join_keys, "left"
        )
        .select(
            *join_keys,
            F.when(target.isNull(), "pending").otherwise("settled").alias("status"),
            TARGET,
            "prob_up",
            "expected_ret",
            ((F.col("prob_up") >= 0.5) == (target > 0)).alias("is_hit"),
        )
    )
    daily_totals = outcomes.groupBy("date").agg(
        F.count(target).alias("n"),
        F.count_if(is_hit).alias("hits"),
        F.sum(F.abs(F.col("expected_ret") - target)).alias("errors"),
    )
    # There is only one row per date, so an unpartitioned window and a broadcast join are safe.
    cumulative_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    n_settled = F.sum("n").over(cumulative_window)
    running_metrics = daily_totals.select(
        "date",
        n_settled.alias("n_settled"),
        F.try_divide(F.sum("hits").over(cumulative_window), n_settled).alias(
            "running_acc"
        ),
        F.try_divide(F.sum("errors").over(cumulative_window), n_settled).alias(
            "running_mae"
        ),
    )
    return outcomes.join(F.broadcast(running_metrics), "date").select(
        *outcomes.columns, *running_metrics.columns[1:]
    )
