"""Streaming inference for what-if requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gapline.features.requests import SNAPSHOT_INPUTS, deduplicate_requests
from gapline.ml.bundle import ModelBundle
from gapline.operators.joins import select_distinct_keys
from gapline.plans.predict import PREDICTION_COLUMNS, score_requests
from gapline.schemas import Table
from gapline.session import materialize
from gapline.sources.store import Store, Transaction
from gapline.sources.tables import TableSource
from gapline.streaming.runner import start_stream

PREDICTIONS = Table(
    name="predictions",
    key=("request_id",),
    columns={**PREDICTION_COLUMNS, **dict.fromkeys(SNAPSHOT_INPUTS, "double")},
    newest_by=("request_id",),
)


def start_predictions(
    requests: DataFrame,
    source: TableSource,
    model_folder: str,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes one prediction per request to ``PREDICTIONS``. Models are loaded once at startup.

    Requests are deduplicated against the output table, so duplicates are skipped no matter how late they arrive.
    """
    bundle = ModelBundle.load(store.spark, model_folder)

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        already_scored = transaction.read(PREDICTIONS).join(
            select_distinct_keys(batch, "request_id"), "request_id", "left_semi"
        )
        new_requests = materialize(
            deduplicate_requests(batch).join(already_scored, "request_id", "left_anti")
        )
        if not new_requests.isEmpty():
            transaction.merge(PREDICTIONS, score_requests(new_requests, source, bundle))

    return start_stream(requests, store, PREDICTIONS.name, process_batch, interval)
