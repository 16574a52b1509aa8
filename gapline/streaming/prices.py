"""Streaming jobs that derive the price table, next-day features and realized gaps from the feed of bar versions.

Each stream stores the bars it needs in its own table, so the streams can run and restart independently.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapline.config import FeatureConfig
from gapline.features import inputs
from gapline.features.bars import with_bar_features
from gapline.features.events import with_gap
from gapline.features.names import BAR_FEATURES, TARGET
from gapline.features.reports import is_event
from gapline.ingest.prices import DELIVERY_ORDER, drop_undated_deliveries
from gapline.operators.joins import select_distinct_keys
from gapline.operators.reshape import union_by_name
from gapline.operators.timeline import overlay_updates, same_day_join
from gapline.operators.versions import get_latest_records
from gapline.schemas import DAILY_PRICES, EARNINGS_CALENDAR, Table
from gapline.session import materialize
from gapline.sources.store import Store, Transaction
from gapline.sources.tables import SymbolSubset, TableSource
from gapline.streaming.runner import start_stream, start_upserts
from gapline.streaming.surroundings import update_report_bars
from gapline.streaming.tails import update_tails, explode_tail_bars

# Number of buckets in each bar history table. It must not change for an existing store.
SYMBOL_BUCKETS = 32

FED_PRICES = Table(
    name="fed_prices",
    key=DAILY_PRICES.key,
    columns={**DAILY_PRICES.columns, "feed_id": "bigint"},
    newest_by=DELIVERY_ORDER,
)

NEXT_BAR_FEATURES = Table(
    name="next_bar_features",
    key=("symbol",),
    columns={
        "symbol": "string",
        "n_bars": "bigint",
        "last_date": "date",
        **dict.fromkeys(("pre_close", *BAR_FEATURES), "double"),
        "revision": "bigint",
    },
    newest_by=("revision",),
)

# A label invalidated by a correction is kept as a tombstone (is_labelled = false) that supersedes the old row.
GAP_LABELS = Table(
    name="gap_labels",
    key=EARNINGS_CALENDAR.key,
    columns={
        "symbol": "string",
        "report_date": "date",
        **dict.fromkeys(("pre_close", "next_open", TARGET), "double"),
        "is_labelled": "boolean",
        "revision": "bigint",
    },
    newest_by=("revision",),
)


def start_price_upserts(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest delivery of each bar into ``FED_PRICES``."""
    return start_upserts(drop_undated_deliveries(feed), store, FED_PRICES, interval)


def start_next_bar_features(
    feed: DataFrame,
    store: Store,
    interval: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> StreamingQuery:
    """Start a stream that upserts the price features for each symbol's next bar into ``NEXT_BAR_FEATURES``.

    Features are computed from each symbol's tail of recent bars, so batch cost does not grow with history length.
    """
    history_table = bars_behind(NEXT_BAR_FEATURES, config)

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        tails = update_tails(
            transaction, history_table, batch, config.close_column, store.version()
        )
        next_bars = tails.select(
            "symbol",
            (F.lit(dt.date.max.isoformat()).cast("date") + 1).alias("date"),
            (F.col("n_dropped") + F.size("bars")).alias("n_bars"),
            F.array_max("bars.date").alias("last_date"),
            "revision",
        )
        bars = union_by_name(
            [inputs.bars(explode_tail_bars(tails), config.close_column), next_bars]
        )
        transaction.merge(
            NEXT_BAR_FEATURES, with_bar_features(bars, config, at="n_bars")
        )

    return start_stream(
        drop_undated_deliveries(feed),
        store,
        NEXT_BAR_FEATURES.name,
        process_batch,
        interval,
    )


def start_gap_labels(
    feed: DataFrame,
    source: TableSource,
    store: Store,
    interval: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> StreamingQuery:
    """Start a stream that updates ``GAP_LABELS`` for reports in ``source`` whose gap the feed completes or corrects.

    Each batch reads only the bars adjacent to its symbols' reports. Those from ``source`` are cached in the state
    table, so restart the stream with a new store after reloading the prices in ``source``.
    """
    history_table = bars_behind(GAP_LABELS, config)
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in FED_PRICES.columns.items()
        if name not in history_table.columns
    }

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        incoming_bars = materialize(
            get_latest_records(
                history_table.conform(batch), history_table.key, history_table.newest_by
            )
        )
        reports = materialize(
            inputs.reports(
                SymbolSubset(
                    source, select_distinct_keys(incoming_bars, "symbol")
                ).read(EARNINGS_CALENDAR)
            )
        )
        report_bars = update_report_bars(
            transaction, history_table, incoming_bars, reports, source, store.version()
        )
        report_bars = report_bars.withColumns(null_columns)
        is_from_feed = F.col("feed_id").isNotNull()
        source_bars, feed_bars = (
            inputs.bars(report_bars.filter(condition), config.close_column)
            for condition in (~is_from_feed, is_from_feed)
        )
        daily_gaps = with_gap(
            same_day_join(
                overlay_updates(source_bars, feed_bars, flag="is_fed"), reports
            ),
            config,
        )
        near_feed = F.max("is_fed").over(
            Window.partitionBy("symbol").orderBy("date").rowsBetween(-1, 1)
        )
        labels = (
            daily_gaps.withColumn("near_feed", near_feed)
            .filter(F.col("near_feed") & is_event())
            .withColumn(
                "is_labelled",
                (F.zeroifnull("pre_close") > 0) & F.col("next_open").isNotNull(),
            )
            .withColumnRenamed("date", "report_date")
        )
        transaction.merge(
            GAP_LABELS, labels.withColumn("revision", F.lit(store.version()))
        )

    return start_stream(
        drop_undated_deliveries(feed), store, GAP_LABELS.name, process_batch, interval
    )


def current_gap_labels(store: Store) -> DataFrame:
    """Read the current gap labels, excluding tombstones."""
    return store.read(GAP_LABELS).filter("is_labelled").drop("is_labelled", "revision")


def bars_behind(table: Table, config: FeatureConfig) -> Table:
    """Define the bar history table for the stream that derives ``table``. Gap labels need only opens and closes."""
    close_column = config.close_column
    value_columns = (
        ("open", close_column)
        if table == GAP_LABELS
        else ("open", "high", "low", close_column, "volume")
    )
    columns = {
        name: FED_PRICES.columns[name]
        for name in (*FED_PRICES.key, *value_columns, *DELIVERY_ORDER)
    }
    return replace(
        FED_PRICES,
        name=f"{table.name}_bars",
        columns=columns,
        symbol_buckets=SYMBOL_BUCKETS,
    )
