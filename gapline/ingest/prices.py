"""Parse and deduplicate daily and hourly price bars from raw API responses and the versioned bar feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.functions.parsing import (
    is_blank,
    parse_count,
    parse_date,
    parse_number,
    parse_timestamp,
)
from gapline.operators.versions import flag_latest, get_latest_records
from gapline.schemas import DAILY_PRICES
from gapline.sources.responses import (
    ARRIVAL_ORDER,
    Endpoint,
    elements,
    parse_records,
    build_string_struct,
)

# Maps table columns to vendor field names.
_DAILY_NUMBERS = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "adj_close": "adjClose",
    "change": "change",
    "change_percent": "changePercent",
    "vwap": "vwap",
    "change_over_time": "changeOverTime",
}
_DAILY_COUNTS = {"volume": "volume", "unadj_volume": "unadjustedVolume"}

PRICES = ("open", "high", "low", "close")

DAILY = Endpoint(
    "daily",
    build_string_struct(
        "date", "label", *_DAILY_NUMBERS.values(), *_DAILY_COUNTS.values()
    ),
    wrapped=True,
)
HOURLY = Endpoint(
    "hourly", build_string_struct("date", *PRICES, "volume"), wrapped=True
)

# Sort key for deduplicating deliveries of the same bar; the highest value is the latest.
DELIVERY_ORDER = ("loaded_at", "feed_id")


def bar_values(record: Column) -> list[Column]:
    """Return the typed non-key columns of a daily bar."""
    return [
        *(
            parse_number(record[key]).alias(name)
            for name, key in _DAILY_NUMBERS.items()
        ),
        *(parse_count(record[key]).alias(name) for name, key in _DAILY_COUNTS.items()),
        record["label"].alias("label"),
    ]


def classify_records(responses: DataFrame) -> DataFrame:
    """Label every element of every history chunk, including duplicates, with its expected load outcome."""
    record = F.col("record")
    date = parse_date(record["date"])
    rejection_reason = F.when(record.isNull(), "not_object").when(
        is_blank(record["date"]), "undated"
    )
    parsed = elements(responses, DAILY.only("date", "close")).select(
        *ARRIVAL_ORDER,
        "symbol",
        "chunk_seq",
        date.alias("date"),
        parse_number(record["close"]).alias("close"),
        rejection_reason.when(date.isNull(), "bad_date").alias("fate"),
    )
    outcome = F.coalesce(
        "fate", F.when(F.col("_is_last"), "kept").otherwise("superseded")
    )
    return (
        flag_latest(parsed, DAILY_PRICES.key, ARRIVAL_ORDER, "_is_last")
        .withColumn("fate", outcome)
        .drop("_is_last")
    )


def parse_hourly_bars(
    responses: DataFrame,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Parse hourly bars, keeping the latest per symbol and exchange time within an optional inclusive date range."""
    record = F.col("record")
    parsed = parse_records(responses, HOURLY).select(
        "symbol",
        parse_timestamp(record["date"]).alias("bar_time"),
        *(parse_number(record[name]).alias(name) for name in PRICES),
        parse_count(record["volume"]).alias("volume"),
        *ARRIVAL_ORDER,
    )
    bar_date = F.col("bar_time").cast("date")
    if start_date is not None:
        parsed = parsed.filter(bar_date >= start_date)
    if end_date is not None:
        parsed = parsed.filter(bar_date <= end_date)
    key_columns = ["symbol", "bar_time"]
    return get_latest_records(
        parsed.dropna(subset=key_columns), key_columns, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def drop_undated_deliveries(feed: DataFrame) -> DataFrame:
    """Drop feed rows with a NULL date."""
    return feed.filter(F.col("date").isNotNull())


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each bar in the feed."""
    return get_latest_records(
        drop_undated_deliveries(feed), DAILY_PRICES.key, DELIVERY_ORDER
    )
