"""Queries that load landed vendor responses and the price feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapline.ingest import earnings, listing, prices, status
from gapline.plans import load
from gapline.plans.extracts import publish_extracts
from gapline.plans.training_table import apply_arrivals
from gapline.plans.workflow import load_all
from gapline.schemas import (
    API_RESPONSES,
    DAILY_PRICES,
    EARNINGS_CALENDAR,
    FUNDAMENTALS,
    PRICE_FEED,
    SYMBOLS,
    Table,
)
from gapline.sources.store import Store
from gapline.sources.tables import ParquetFolder

log = logging.getLogger(__name__)

UNIVERSES = {
    "home_stocks": listing.Universe(
        "norvale stock exchange", "nvsx", "stock", active=True
    ),
    "ostrelau": listing.Universe(exchange="börse ostrelau"),
    "inactive": listing.Universe(active=False),
}


def load_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor's stock list and return the symbols table with each row's merge outcome."""
    return load.load_symbols(
        _create_scratch_store(spark, data_dir, SYMBOLS),
        _read_api_responses(spark, data_dir),
    )


def reload_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the price table from the landed history chunks of all listed symbols."""
    return _run_incremental_load(spark, data_dir, status.PRICE_HISTORY).read(
        DAILY_PRICES
    )


def reload_earnings_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the earnings calendar from the landed report histories of all listed symbols."""
    return _run_incremental_load(spark, data_dir, status.REPORT_HISTORY).read(
        EARNINGS_CALENDAR
    )


def reload_first_symbols(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Run a trial price reload for the first ``limit`` symbols and summarize the rows loaded for each."""
    store = _run_incremental_load(spark, data_dir, status.PRICE_HISTORY, limit)
    load_stats = (
        store.read(DAILY_PRICES)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max_by("close", "date").alias("last_close"),
        )
    )
    selected_symbols = listing.limit_symbols(store.read(SYMBOLS), limit)
    ordered_symbols = selected_symbols.withColumn(
        "load_order", F.row_number().over(Window.orderBy("symbol"))
    )
    return ordered_symbols.join(load_stats, "symbol", "left").fillna(0, "n_rows")


def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four loaders in order and return the inventory of all eight tables."""
    return load_all(
        _create_scratch_store(spark, data_dir, SYMBOLS, *FUNDAMENTALS),
        ParquetFolder(spark, data_dir),
    )


def symbol_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the load flags and return each symbol's price and report load status (loaded, empty or failed)."""
    statuses = load.update_load_flags(
        _create_scratch_store(spark, data_dir, SYMBOLS),
        _read_api_responses(spark, data_dir),
    )
    return statuses.drop("n_undated")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a load run by endpoint and status."""
    symbols = ParquetFolder(spark, data_dir).read(SYMBOLS)
    responses = _read_api_responses(spark, data_dir)
    return status.tally(symbols, status.compute_load_statuses(symbols, responses)).drop(
        "n_undated"
    )


def unpack_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed price chunks into records, labeling each as kept or with the reason a load drops it."""
    classified_records = prices.classify_records(_read_api_responses(spark, data_dir))
    return classified_records.select(
        "response_id", "pos", "symbol", "chunk_seq", "date", "close", "fate"
    )


def missing_price_chunks(
    spark: SparkSession, data_dir: str, end_year: int = 2025
) -> DataFrame:
    """Find the ten-year price chunks that an interrupted or failed backfill still has to fetch."""
    return status.find_missing_chunks(
        ParquetFolder(spark, data_dir).read(SYMBOLS),
        _read_api_responses(spark, data_dir),
        end_year,
    )


def filter_listing_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock list entries that belong to each trading universe in ``UNIVERSES``."""
    members = listing.get_universe_members(
        _read_api_responses(spark, data_dir), UNIVERSES
    )
    return members.select(
        "universe",
        "response_id",
        "pos",
        "symbol",
        "exchange",
        "security_type",
        "active",
    )


def normalize_live_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse live responses into typed reports, normalizing field names. Invalid responses are logged as errors."""
    responses = _read_api_responses(spark, data_dir)
    if error_counts := dict(
        earnings.find_live_errors(responses).groupBy("error").count().collect()
    ):
        log.error("Live earnings responses without a record array: %s", error_counts)
    return earnings.filter_to_fetch_window(earnings.parse_live_reports(responses)).drop(
        "fetched_at"
    )


def live_earnings_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live earnings responses that have no record array, with the reason for each."""
    return earnings.find_live_errors(_read_api_responses(spark, data_dir))


def load_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed hourly bar per symbol and exchange timestamp."""
    return prices.parse_hourly_bars(_read_api_responses(spark, data_dir))


def upsert_earnings_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newly fetched reports and return the earnings calendar with each row's merge outcome."""
    return load.upsert_reports(
        _create_scratch_store(spark, data_dir, SYMBOLS, EARNINGS_CALENDAR),
        _read_api_responses(spark, data_dir),
    )


def upsert_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest bar versions and return the price table with each row's merge outcome."""
    feed = ParquetFolder(spark, data_dir).read(PRICE_FEED)
    return load.upsert_prices(
        _create_scratch_store(spark, data_dir, DAILY_PRICES), feed
    )


def update_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the price feed and newly fetched reports to the event feature table and return each row's outcome."""
    store = _create_scratch_store(
        spark, data_dir, SYMBOLS, DAILY_PRICES, EARNINGS_CALENDAR, *FUNDAMENTALS
    )
    return apply_arrivals(
        store,
        ParquetFolder(spark, data_dir).read(PRICE_FEED),
        _read_api_responses(spark, data_dir),
    )


def extract_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven model input extracts and return row, null and symbol counts per column."""
    return publish_extracts(ParquetFolder(spark, data_dir), Store.scratch(spark))


def _read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(API_RESPONSES)


def _create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    return Store.scratch(spark).adopt(ParquetFolder(spark, data_dir), tables)


def _run_incremental_load(
    spark: SparkSession,
    data_dir: str,
    history: status.HistorySpec,
    limit: int | None = None,
) -> Store:
    store = _create_scratch_store(spark, data_dir, SYMBOLS)
    load.reload_history(store, _read_api_responses(spark, data_dir), history, limit)
    return store
