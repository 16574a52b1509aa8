"""Streaming jobs that derive the earnings calendar and ingestion health metrics from vendor responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapline.ingest.earnings import parse_report_versions
from gapline.schemas import EARNINGS_CALENDAR, Table
from gapline.session import setting
from gapline.sources.responses import ARRIVAL_ORDER, HTTP_OK
from gapline.sources.store import Store
from gapline.streaming.runner import start_upserts

# Retryable HTTP status codes.
_THROTTLED = 429
_SERVER_ERRORS = (500, 502, 503, 504)

_STATE_PARTITIONS = 2

LANDED_REPORTS = Table(
    name="landed_reports",
    key=EARNINGS_CALENDAR.key,
    columns={
        **{
            name: dtype
            for name, dtype in EARNINGS_CALENDAR.columns.items()
            if name != "loaded_at"
        },
        "fetched_at": "timestamp_ntz",
        "response_id": "bigint",
        "pos": "int",
    },
    newest_by=ARRIVAL_ORDER,
)

FETCH_HEALTH = Table(
    name="fetch_health",
    key=("endpoint", "hour_start"),
    columns={
        "endpoint": "string",
        "hour_start": "timestamp_ntz",
        "n_calls": "bigint",
        "n_ok": "bigint",
        "n_throttled": "bigint",
        "n_server_errors": "bigint",
        "n_broken": "bigint",
        "n_refused": "bigint",
        "body_bytes": "bigint",
    },
    newest_by=("n_calls",),
)


def start_report_upserts(
    responses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each report's latest record into ``LANDED_REPORTS``, skipping malformed bodies."""
    return start_upserts(
        parse_report_versions(responses), store, LANDED_REPORTS, interval
    )


def start_fetch_health(
    responses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts calls per endpoint and hour in ``FETCH_HEALTH``, with one state row per group."""
    status = F.col("status")
    hourly = responses.groupBy("endpoint", F.window("fetched_at", "1 hour")).agg(
        F.count("*").alias("n_calls"),
        F.count_if(status == HTTP_OK).alias("n_ok"),
        F.count_if(status == _THROTTLED).alias("n_throttled"),
        F.count_if(status.isin(*_SERVER_ERRORS)).alias("n_server_errors"),
        F.count_if(status.isNull()).alias("n_broken"),
        F.count_if(~status.isin(HTTP_OK, _THROTTLED, *_SERVER_ERRORS)).alias(
            "n_refused"
        ),
        F.sum(F.zeroifnull(F.octet_length("body"))).alias("body_bytes"),
    )
    # The state partition count is fixed when the stream first starts, and every batch commits every partition.
    with setting(
        responses.sparkSession, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
    ):
        return start_upserts(
            hourly.withColumn("hour_start", F.col("window.start")),
            store,
            FETCH_HEALTH,
            interval,
        )
