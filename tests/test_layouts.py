"""Tests that bucketing avoids shuffles and year partitioning prunes files without changing results."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gapline.features.events import build_event_features
from gapline.features.requests import deduplicate_requests, featured_requests
from gapline.operators.reshape import create_small_dataframe
from gapline.plans.load import upsert_prices
from gapline.schemas import DAILY_PRICES, PRICE_FEED, SCORING_REQUESTS
from gapline.sources.bucketed import BucketedTables
from gapline.sources.periods import MAX_RANGES, Period
from gapline.sources.tables import OverlaySource, SymbolSubset
from tests.support import (
    assert_same_rows,
    bar,
    day,
    make_feed_record,
    get_physical_plan,
    make_request,
    collect_rows,
)


@pytest.mark.usefixtures("no_broadcasts")
def test_features_from_bucketed_tables_need_no_exchange(spark, sample, tmp_path):
    published = BucketedTables.publish(spark, sample, str(tmp_path), n_buckets=5)
    features_df = build_event_features(published)
    assert "Exchange" not in get_physical_plan(features_df)
    assert len(published.read(DAILY_PRICES).inputFiles()) == 5
    assert_same_rows(features_df.toArrow(), build_event_features(sample).toArrow())


def test_opens_latest_bucketed_version_without_catalog_entry(spark, folder, tmp_path):
    target = str(tmp_path / "the team's copy")
    with pytest.raises(FileNotFoundError):
        BucketedTables.open(spark, target)
    for symbols in ("A", "BC"):
        source = folder(daily_prices=[bar(symbol, 0) for symbol in symbols])
        published = BucketedTables.publish(spark, source, target, tables=[DAILY_PRICES])
        spark.sql(f"DROP TABLE {published.database}.daily_prices")
    symbol_counts_df = (
        BucketedTables.open(spark, target).read(DAILY_PRICES).groupBy("symbol").count()
    )
    assert collect_rows(symbol_counts_df) == [("B", 1), ("C", 1)]
    assert "Exchange" not in get_physical_plan(symbol_counts_df)


def period_around(spark, day_offsets, days_before, days_after):
    dates_df = create_small_dataframe(
        spark,
        [(None if offset is None else day(offset),) for offset in day_offsets],
        "date date",
    )
    return Period.around(dates_df, "date", days_before, days_after)


def test_period_covers_all_windows_and_excludes_largest_gaps(spark):
    def get_covered_days(*day_offsets):
        calendar_df = spark.range(-100, 2000).withColumn(
            "date", F.date_add(F.lit(day(0)), F.col("id").cast("int"))
        )
        return [
            row.id
            for row in calendar_df.filter(
                period_around(spark, day_offsets, 2, 1).has_day(F.col("date"))
            ).collect()
        ]

    assert get_covered_days(None) == []
    assert get_covered_days(None, 10, 11, 15, 50) == [*range(8, 17), *range(48, 52)]
    squares = [number**2 for number in range(40)]
    assert len(period_around(spark, squares, 2, 1).ranges) == MAX_RANGES
    assert get_covered_days(*squares) == sorted(
        {*range(squares[-MAX_RANGES])} | {n + d for n in squares for d in range(-2, 2)}
    )


def test_partition_pruning_reads_only_requested_years(spark, folder, store, tmp_path):
    request_rows = [
        make_request(1, "A", 170),
        make_request(2, "B", -2750),
        make_request(3, "B", None),
    ]
    history = [
        bar(symbol, offset, 50.0 + offset % 7)
        for symbol in "AB"
        for offset in range(-3600, 700, 3)
    ]
    source = folder(
        daily_prices=history,
        scoring_requests=request_rows,
        price_feed=[make_feed_record(1, "C", 5)],
    )
    store.replace({DAILY_PRICES: source.read(DAILY_PRICES)})
    upsert_prices(store, source.read(PRICE_FEED))

    required_partitions = {f"year={year}" for year in (2015, 2016, 2023, 2024)}
    pruned_files = [
        file
        for file in Path(tmp_path, "store").rglob("*.parquet")
        if file.parent.name not in required_partitions
    ]
    for file in pruned_files:
        file.write_bytes(b"made unreadable for the test")
    requests_df = deduplicate_requests(source.read(SCORING_REQUESTS))
    assert len(pruned_files) == 8
    assert_same_rows(
        featured_requests(requests_df, store).toArrow(),
        featured_requests(requests_df, source).toArrow(),
    )

    wrapped_source = SymbolSubset(
        OverlaySource(store, {}), requests_df.select("symbol")
    )
    recent_df = wrapped_source.read_period(
        DAILY_PRICES, period_around(spark, [171], 0, 0)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*year", get_physical_plan(recent_df))
    assert collect_rows(recent_df, "symbol", "date") == [
        ("A", day(171)),
        ("B", day(171)),
    ]
