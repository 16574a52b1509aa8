"""Track the load status of each symbol's histories and find chunks that still need fetching."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.functions.parsing import parse_date
from gapline.ingest.earnings import EARNINGS, report_values
from gapline.ingest.prices import DAILY, bar_values
from gapline.operators.reshape import build_label_grid, union_by_name
from gapline.schemas import DAILY_PRICES, EARNINGS_CALENDAR, Table
from gapline.sources.responses import ARRIVAL_ORDER, Endpoint, calls

OK, NO_DATA, ERROR = STATUSES = ("ok", "no_data", "error")


@dataclass(frozen=True)
class HistorySpec:
    """Source endpoint, value parser, target table and load flag column for a per-symbol history."""

    endpoint: Endpoint
    values: Callable[[Column], list[Column]]
    table: Table
    flag: str


PRICE_HISTORY = HistorySpec(DAILY, bar_values, DAILY_PRICES, "prices_loaded")
REPORT_HISTORY = HistorySpec(
    EARNINGS, report_values, EARNINGS_CALENDAR, "earnings_loaded"
)
HISTORIES = (PRICE_HISTORY, REPORT_HISTORY)


def digest(
    responses: DataFrame, history: HistorySpec, with_values: bool = True
) -> DataFrame:
    """Aggregate responses into the records and chunk statistics a load needs, parsing each body once.

    Returns one row per target table key, with the latest record in ``newest``. Rows with a NULL date
    summarize each chunk of a symbol: whether any attempt ``succeeded``, and its ``n_undated`` record count.
    """
    record = F.col("record")
    date = F.col(history.table.date_column)
    endpoint = history.endpoint if with_values else history.endpoint.only("date")
    parsed_responses = calls(responses.dropna(subset="symbol"), endpoint)
    # Append a NULL so that every call produces a row with a NULL date, even if all its records are dated.
    exploded = parsed_responses.select(
        "*",
        F.posexplode_outer(F.array_append("elements", F.lit(None))).alias(
            "pos", "record"
        ),
    )
    values = (
        F.struct(*history.values(record)) if with_values else F.lit(None).cast("int")
    )
    parsed_records = exploded.withColumns(
        {history.table.date_column: parse_date(record["date"]), "values": values}
    )
    return parsed_records.groupBy(
        *history.table.key, F.when(date.isNull(), F.col("chunk_seq")).alias("chunk_seq")
    ).agg(
        F.max_by("values", F.struct(*ARRIVAL_ORDER)).alias("newest"),
        F.bool_or("succeeded").alias("succeeded"),
        F.count_if(record.isNotNull() & date.isNull()).alias("n_undated"),
    )


def extract_table_rows(digested: DataFrame, history: HistorySpec) -> DataFrame:
    """Extract the target table rows from the output of ``digest``."""
    return digested.dropna(subset=history.table.date_column).select(
        *history.table.key, "newest.*"
    )


def compute_load_statuses(symbols: DataFrame, responses: DataFrame) -> DataFrame:
    """Run ``compute_load_status`` for every history directly from the responses and union the results."""
    return union_by_name(
        compute_load_status(
            symbols, digest(responses, history, with_values=False), history
        )
        for history in HISTORIES
    )


def compute_load_status(
    symbols: DataFrame, digested: DataFrame, history: HistorySpec
) -> DataFrame:
    """Summarize ``digest`` output per symbol as ``endpoint, n_rows, n_undated, failed_chunks, status, loaded``.

    A chunk counts as failed only if none of its attempts succeeded. A symbol with no rows is marked as an
    error if a chunk failed or it was never fetched, so that a later run retries it.
    """
    counts = digested.groupBy("symbol").agg(
        F.count(history.table.date_column).alias("n_rows"),
        F.count_if(~F.col("succeeded")).alias("failed_chunks"),
        F.sum("n_undated").alias("n_undated"),
    )
    status = (
        F.when(F.col("n_rows") > 0, OK)
        .when(F.col("failed_chunks") == 0, NO_DATA)
        .otherwise(ERROR)
    )
    symbols_with_counts = symbols.select("symbol").join(counts, "symbol", "left")
    return symbols_with_counts.select(
        "symbol",
        F.lit(history.endpoint.name).alias("endpoint"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_rows", "n_undated", "failed_chunks")
        ),
        status.alias("status"),
        (status != ERROR).alias("loaded"),
    )


def with_load_flags(
    symbols: DataFrame,
    statuses: DataFrame,
    histories: Sequence[HistorySpec],
    now: Column,
) -> DataFrame:
    """Update each symbol's load flags for ``histories`` from ``statuses``, defaulting to False if no status exists."""
    flag_columns = [history.flag for history in histories]
    flag_exprs = (
        F.bool_or(_matches_endpoint(history) & F.col("loaded")).alias(history.flag)
        for history in histories
    )
    flagged = symbols.drop(*flag_columns).join(
        statuses.groupBy("symbol").agg(*flag_exprs), "symbol", "left"
    )
    return (
        flagged.fillna(False, flag_columns)
        .withColumn("updated_at", now)
        .select(symbols.columns)
    )


def tally(
    symbols: DataFrame,
    statuses: DataFrame,
    histories: Sequence[HistorySpec] = HISTORIES,
) -> DataFrame:
    """Aggregate load counts by endpoint and status, including zero counts. ``symbols`` holds the pre-load flags."""
    was_loaded = F.coalesce(
        *(
            F.when(_matches_endpoint(history), F.col(history.flag))
            for history in histories
        ),
        F.lit(False),
    )
    counts = (
        statuses.join(symbols, "symbol")
        .groupBy("endpoint", "status")
        .agg(
            F.count("*").alias("n_symbols"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_undated").alias("n_undated"),
            F.count_if(F.col("failed_chunks") > 0).alias("n_with_failed_chunks"),
            F.count_if(F.col("loaded") != was_loaded).alias("n_flag_changes"),
        )
    )
    endpoints = [history.endpoint.name for history in histories]
    status_grid = build_label_grid(
        symbols.sparkSession, endpoint=endpoints, status=STATUSES
    )
    return status_grid.join(counts, ["endpoint", "status"], "left").fillna(0)


def find_missing_chunks(
    symbols: DataFrame,
    responses: DataFrame,
    end_year: int,
    start_year: int = 1980,
    years_per_chunk: int = 10,
) -> DataFrame:
    """Return each symbol's price history chunks that have not been fetched successfully, with their date ranges."""
    attempts = (
        calls(responses, DAILY)
        .groupBy("symbol", "chunk_seq")
        .agg(
            F.bool_or("succeeded").alias("done"),
            F.count("*").alias("n_attempts"),
            F.max_by("status", F.struct("fetched_at", "response_id")).alias(
                "last_status"
            ),
        )
    )
    chunk_indices = list(range(len(range(start_year, end_year + 1, years_per_chunk))))
    expected_chunks = symbols.select(
        "symbol", F.explode(F.lit(chunk_indices).cast("array<int>")).alias("chunk_seq")
    )
    first_year = start_year + F.col("chunk_seq") * years_per_chunk
    last_year = F.least(first_year + (years_per_chunk - 1), F.lit(end_year))
    return (
        expected_chunks.join(attempts, ["symbol", "chunk_seq"], "left")
        .filter(~F.col("done").eqNullSafe(True))
        .select(
            "symbol",
            "chunk_seq",
            F.make_date(first_year, F.lit(1), F.lit(1)).alias("from_date"),
            F.make_date(last_year, F.lit(12), F.lit(31)).alias("to_date"),
            F.zeroifnull("n_attempts").alias("n_attempts"),
            "last_status",
        )
    )


def _matches_endpoint(history: HistorySpec) -> Column:
    return F.col("endpoint") == history.endpoint.name
