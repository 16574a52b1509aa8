"""Shared helpers for starting streaming queries.

No stream uses a watermark, because corrections may arrive years late and must still be applied. Instead,
each micro-batch is merged into a store table that keeps the latest version of each row. The merge is
idempotent and order-independent, so replaying a batch after a restart has no effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gapline.schemas import Table
from gapline.sources.store import Store, Transaction


def start_stream(
    stream: DataFrame,
    store: Store,
    checkpoint_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of ``stream`` to ``store`` in one transaction, resuming from ``checkpoint_name``.

    With a trigger ``interval`` such as '1 minute', the stream runs indefinitely. Without one, it processes
    all available data and then stops.
    """

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        with store.transaction() as transaction:
            process_batch(transaction, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.start(
        checkpointLocation=f"{store.root}/_checkpoints/{checkpoint_name}"
    )


def start_upserts(
    versions: DataFrame, store: Store, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest version of each row into ``table``."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.merge(table, batch)

    return start_stream(versions, store, table.name, process_batch, interval)
