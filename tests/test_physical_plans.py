"""Test the physical plan properties that queries need in order to scale to large tables."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from gapline.ingest.prices import get_latest_deliveries
from gapline.plans.load import upsert_prices
from gapline.queries import analysis, exports, features, loading, requests
from gapline.schemas import CSV_LINES, DAILY_PRICES, PRICE_FEED
from gapline.session import checkpoint_root, setting
from gapline.sources.tables import ParquetFolder
from gapline.streaming import prices
from tests.support import (
    bar,
    make_feed_record,
    get_physical_plan,
    collect_rows,
    write_records,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture
def steps(spark, monkeypatch):
    """Capture the physical plan of each checkpoint and Parquet write, since the final result's plan omits them."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = DataFrameWriter.parquet

    def record_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def record_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield plans


def get_pre_shuffle_operators(plan, path):
    """For each file scan under ``path``, yield the operators between the scan and its first exchange."""
    lines = [
        (re.search(r"\w", line).start(), line)
        for line in plan.splitlines()
        if line.strip()
    ]
    for index, (depth, node) in enumerate(lines):
        if "FileScan" in node and path in node:
            ancestors = []
            for indent, line in reversed(lines[:index]):
                if indent < depth:
                    ancestors.append(line)
                    depth = indent
            yield "\n".join(ancestors).partition("Exchange")[0]


@pytest.mark.parametrize(
    "query",
    [
        features.event_features,
        features.refresh_bar_features,
        requests.request_features,
        requests.request_scenario_history,
        requests.request_live_reports,
        analysis.missing_trading_days,
        analysis.gap_by_surprise_decile,
        exports.latest_fundamental_versions,
        loading.load_summary,
    ],
)
def test_plans_have_no_python_udfs_or_nested_loop_joins(sample, steps, query):
    steps.append(get_physical_plan(query(sample.spark, sample.root)))
    assert not re.search("Python|Cartesian|NestedLoop", "".join(steps))


@pytest.mark.parametrize(
    "query",
    [features.daily_panel, features.trailing_valuation, analysis.symbol_gap_profile],
)
def test_bars_and_reports_share_a_single_shuffle(sample, query):
    assert get_physical_plan(query(sample.spark, sample.root)).count("Exchange") == 1


def test_unused_features_are_pruned(sample):
    plan = get_physical_plan(features.gap_targets(sample.spark, sample.root))
    assert "struct<symbol:string,date:date,open:double,close:double>" in plan
    assert "stddev" not in plan


def test_versions_are_partially_deduplicated_before_shuffle(sample):
    _, pre_shuffle_plan = get_physical_plan(
        get_latest_deliveries(sample.read(PRICE_FEED))
    ).split("Exchange")
    assert re.search("partial_max_by|WindowGroupLimit", pre_shuffle_plan)


def test_top_n_limit_is_applied_before_shuffle(sample):
    plan = get_physical_plan(analysis.top_gaps_per_quarter(sample.spark, sample.root))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("query", "n_endpoints"),
    [
        (loading.reload_daily_prices, 1),
        (loading.symbol_load_status, 2),
        (loading.load_summary, 2),
    ],
)
def test_response_bodies_are_parsed_once_with_endpoint_filter_pushdown(
    sample, steps, query, n_endpoints
):
    steps.append(get_physical_plan(query(sample.spark, sample.root)))
    assert (
        "".join(steps).count("parseJson")
        == "".join(steps).count("EqualTo(endpoint")
        == n_endpoints
    )


def test_csv_lines_are_parsed_once(sample):
    assert (
        get_physical_plan(exports.read_scores_csv(sample.spark, sample.root)).count(
            "from_csv"
        )
        == 1
    )


def test_load_parses_each_export_file_once_and_collects_error_metrics_on_write(
    sample, steps, monkeypatch
):
    dataframe_cls = type(sample.spark.range(0))
    n_files = (
        sample.read(CSV_LINES).select("export_date", "file_name").distinct().count()
    )
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: steps.append(get_physical_plan(df)) or original_collect(df),
    )
    exports.load_fundamentals(sample.spark, sample.root)
    csv_plans = [plan for plan in steps if "from_csv" in plan]
    assert [plan.count("from_csv") for plan in csv_plans] == [1] * n_files
    assert all(
        "CollectMetrics" in plan and "EqualTo(export_date" in plan for plan in csv_plans
    )


def test_small_upsert_across_all_years_does_not_shuffle_unchanged_rows(
    folder, store, steps
):
    day_offsets = (-800, -400, -5, 5, 400)
    bars = [bar(symbol, offset) for symbol in "AB" for offset in day_offsets]
    source = folder(
        daily_prices=bars,
        price_feed=[make_feed_record(1, "A", offset) for offset in day_offsets],
    )
    store.replace({DAILY_PRICES: source.read(DAILY_PRICES)})
    upsert_prices(store, source.read(PRICE_FEED))
    updated_operators, unchanged_operators = get_pre_shuffle_operators(
        steps[-1], "store/daily_prices"
    )
    assert "LeftSemi" in updated_operators
    assert (
        "LeftAnti" in unchanged_operators and "AdaptiveSparkPlan" in unchanged_operators
    )


def test_micro_batch_reads_full_history_only_for_symbols_with_late_bars(
    spark, store, steps, tmp_path
):
    def run_batch(feed_id, symbols, day_offsets):
        records = [
            make_feed_record(feed_id, symbol, offset)
            for symbol in symbols
            for offset in day_offsets
        ]
        write_records(
            tmp_path / "price_feed.parquet" / f"{feed_id}.parquet", PRICE_FEED, records
        )
        steps.clear()
        prices.start_next_bar_features(
            ParquetFolder(spark, str(tmp_path)).stream(PRICE_FEED), store
        ).awaitTermination()
        return [
            operators
            for plan in steps
            for operators in get_pre_shuffle_operators(plan, "next_bar_features_bars")
        ]

    run_batch(1, "ABCDEFGH", range(100))
    files = Path(tmp_path, "store").glob("next_bar_features_*/**/*.parquet")
    other_symbol_files = [
        file
        for file in files
        if "A" not in pq.ParquetFile(file).read()["symbol"].to_pylist()
    ]
    for file in other_symbol_files:
        file.write_bytes(b"made unreadable for the test")
    assert run_batch(2, "A", [36, 100]) == []
    (bar_operators,) = run_batch(3, "A", [-1])
    assert len(other_symbol_files) > 8 and "LeftSemi" in bar_operators
    assert collect_rows(store.read(prices.NEXT_BAR_FEATURES), "symbol", "n_bars")[
        :2
    ] == [("A", 102), ("B", 100)]


def test_bars_join_request_histories_on_symbol_and_time_block(sample):
    assert re.search(
        r"Join \[symbol#\d+, _block#",
        get_physical_plan(requests.request_features(sample.spark, sample.root)),
    )


@pytest.mark.parametrize(
    "query", [requests.resolve_request_dates, requests.request_fundamentals]
)
def test_bars_are_filtered_to_requested_symbols_and_dates_before_shuffle(sample, query):
    plan = get_physical_plan(query(sample.spark, sample.root))
    assert {
        "LeftSemi" in operators
        for operators in get_pre_shuffle_operators(plan, "daily_prices")
    } == {True}
    assert re.search(r"daily_prices.*PushedFilters: .*GreaterThanOrEqual\(date", plan)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
