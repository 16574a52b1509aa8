"""Loaders that build and update the tables of a store.

Each loader is idempotent and publishes its tables in a single commit, so an interrupted load
can simply be rerun.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.ingest.listing import limit_symbols, get_latest_names
from gapline.ingest.prices import get_latest_deliveries
from gapline.ingest.status import (
    HISTORIES,
    REPORT_HISTORY,
    STATUSES,
    HistorySpec,
    digest,
    extract_table_rows,
    compute_load_status,
    compute_load_statuses,
    with_load_flags,
)
from gapline.operators.keys import count_key_violations
from gapline.operators.reshape import union_by_name
from gapline.schemas import (
    DAILY_PRICES,
    EARNINGS_CALENDAR,
    STORED_TABLES,
    SYMBOLS,
    Table,
)
from gapline.session import materialize
from gapline.sources.store import Store
from gapline.sources.tables import TableSource

log = logging.getLogger(__name__)


class ReloadCounts(NamedTuple):
    """Symbol counts by load status, and the number of records dropped for lack of a valid date."""

    ok: int
    no_data: int
    error: int
    undated_records: int


def get_load_timestamp() -> Column:
    """Return the current UTC time as a literal, so it is consistent across task retries and all tables of a load."""
    return F.lit(
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    ).cast("timestamp_ntz")


def load_symbols(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert the landed stock lists, preserving load flags. Returns the table with each row's ``action``."""
    return _upsert_table(
        store,
        SYMBOLS,
        get_latest_names(responses).withColumn("updated_at", get_load_timestamp()),
    )


def reload_history(
    store: Store,
    responses: DataFrame,
    spec: HistorySpec,
    limit: int | None = None,
    digested: DataFrame | None = None,
) -> ReloadCounts:
    """Rebuild a history table for the store's symbols, and recompute their load flag in the same commit.

    With ``limit``, only the first symbols are loaded; all others have their rows deleted and their flag cleared.
    Pass an already materialized ``digest`` of the responses as ``digested`` to avoid parsing them again.
    """
    now = get_load_timestamp()
    with store.transaction() as transaction:
        symbols = transaction.read(SYMBOLS)
        selected_symbols = limit_symbols(symbols, limit)
        if limit is not None:
            # The selected symbols come first in sort order, so a range filter skips other responses before parsing.
            responses = responses.filter(
                F.col("symbol") <= selected_symbols.agg(F.max("symbol")).first()[0]
            )
        if digested is None:
            digested = materialize(digest(responses, spec))
        transaction.replace(
            {
                spec.table: _repartition_for_write(
                    _filter_to_known_symbols(digested, spec, selected_symbols, now),
                    spec.table,
                )
            }
        )
        statuses = materialize(compute_load_status(selected_symbols, digested, spec))
        transaction.replace({SYMBOLS: with_load_flags(symbols, statuses, [spec], now)})

    status_counts = (F.count_if(F.col("status") == status) for status in STATUSES)
    counts = ReloadCounts(
        *statuses.agg(*status_counts, F.zeroifnull(F.sum("n_undated"))).first()
    )
    log.info("Reloaded %s: %s", spec.table.name, counts)
    return counts


def update_load_flags(store: Store, responses: DataFrame) -> DataFrame:
    """Set both load flags using only the landed responses. Returns the status per symbol and endpoint."""
    symbols = store.read(SYMBOLS)
    statuses = materialize(compute_load_statuses(symbols, responses))
    store.replace(
        {SYMBOLS: with_load_flags(symbols, statuses, HISTORIES, get_load_timestamp())}
    )
    return statuses


def upsert_reports(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert the landed reports for the store's symbols. Returns the table with each row's ``action``."""
    return _upsert_table(
        store, EARNINGS_CALENDAR, build_report_updates(responses, store.read(SYMBOLS))
    )


def upsert_prices(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert the latest delivery of each bar. Returns the table with each row's ``action``."""
    return _upsert_table(store, DAILY_PRICES, build_price_updates(feed))


def build_report_updates(responses: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the latest landed version of each report for ``symbols``, in the earnings calendar schema."""
    return _filter_to_known_symbols(
        digest(responses, REPORT_HISTORY), REPORT_HISTORY, symbols, get_load_timestamp()
    )


def build_price_updates(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each bar, in the price table schema."""
    return get_latest_deliveries(feed).drop("feed_id")


def import_tables(store: Store, source: TableSource) -> DataFrame:
    """Copy all eight tables into ``store``, aborting on null or duplicate keys. Returns the inventory."""
    with store.transaction() as transaction:
        transaction.replace({table: source.read(table) for table in STORED_TABLES})
        if (
            violations := audit_table_keys(transaction, STORED_TABLES)
            .filter("n_missing_key + n_repeated > 0")
            .collect()
        ):
            raise ValueError(f"Import refused: {violations}")
    return build_inventory(store)


def audit_table_keys(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Count each table's rows, rows with an incomplete key, and duplicates beyond the first row per key."""
    keys = {table.name: source.read(table).select(*table.key) for table in tables}
    return count_key_violations(keys, "table_name")


def build_inventory(source: TableSource) -> DataFrame:
    """Return each stored table's row count, distinct symbol count and, if it has a date column, date range."""

    def summarize_table(table: Table) -> DataFrame:
        date = (
            F.col(table.date_column) if table.date_column else F.lit(None).cast("date")
        )
        return source.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )

    return union_by_name(map(summarize_table, STORED_TABLES))


def _filter_to_known_symbols(
    digested: DataFrame, spec: HistorySpec, symbols: DataFrame, now: Column
) -> DataFrame:
    """Extract the rows for ``symbols`` and add ``loaded_at``. Joining after the digest avoids skew from hot symbols."""
    return (
        extract_table_rows(digested, spec)
        .join(symbols, "symbol", "left_semi")
        .withColumn("loaded_at", now)
    )


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition ``df`` so each file holds a range of symbols and each task writes to few year partitions."""
    return df.repartitionByRange(
        *([F.year(table.date_column)] if table.yearly else []), "symbol"
    )


def _upsert_table(store: Store, table: Table, updates: DataFrame) -> DataFrame:
    with store.transaction() as transaction:
        return transaction.upsert(table, updates)
