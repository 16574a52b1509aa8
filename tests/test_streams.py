"""Streaming output is independent of arrival order, micro-batch boundaries, crashes and restarts."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gapline.config import FeatureConfig
from gapline.features import inputs
from gapline.features.bars import FEATURE_LOOKBACK_BARS, with_bar_features
from gapline.features.names import BAR_FEATURES
from gapline.plans.predict import PREDICTION_COLUMNS, predict
from gapline.plans.train import fit_linear_bundle, split_events
from gapline.queries.sql import build_statement
from gapline.schemas import API_RESPONSES, DAILY_PRICES, PRICE_FEED, SCORING_REQUESTS
from gapline.sources.store import Store, Transaction
from gapline.sources.tables import ParquetFolder
from gapline.streaming import prices, requests, responses
from gapline.streaming.surroundings import build_report_bars_table
from gapline.streaming.tails import build_tail_table
from tests.support import (
    assert_same_rows,
    bar,
    connect_duckdb,
    day,
    make_feed_record,
    make_report,
    collect_rows,
    count_shuffled_rows,
    write_records,
)


class LandingFolder:
    """A landing directory that receives a table's Parquet files one at a time."""

    def __init__(self, spark, root, table):
        self.folder = ParquetFolder(spark, str(root))
        self.table = table
        self.n_files = 0

    def land(self, records):
        self.n_files += 1
        write_records(
            Path(self.folder.path(self.table)) / f"{self.n_files}.parquet",
            self.table,
            records,
        )

    def stream(self):
        return self.folder.stream(self.table, max_files_per_batch=1)


@pytest.fixture
def deliver_badly(spark, tmp_path, monkeypatch):
    """Stream a table in random order over three batches, injecting one crash before a commit and one after."""
    original_commit = Store._commit

    def crash_before_commit(*_):
        raise OSError("crash")

    def crash_after_commit(*args):
        original_commit(*args)
        raise OSError("crash")

    def run_stream(source, table, start_query):
        records = pq.read_table(source.path(table)).to_pylist()
        random.Random(3).shuffle(records)
        landing = LandingFolder(spark, tmp_path / "landing", table)
        for batch_index, failing_commit in enumerate(
            [None, crash_before_commit, crash_after_commit]
        ):
            landing.land(records[batch_index::3])
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crash"
                ):
                    patch.setattr(Store, "_commit", failing_commit)
                    start_query(landing.stream()).awaitTermination()
            start_query(landing.stream()).awaitTermination()

    return run_stream


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the number of rows shuffled by the plan of each checkpoint and Parquet write."""
    counts = []

    def with_shuffle_count(action, get_df):
        def wrapper(target, *args, **kwargs):
            df = get_df(target).select("*")
            df.collect()
            counts.append(count_shuffled_rows(df))
            return action(target, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "checkpoint", with_shuffle_count(df_class.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_shuffle_count(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return counts


def assert_matches_sql(df, query_name, source):
    with connect_duckdb(source.root) as conn:
        expected = conn.sql(build_statement(query_name)).to_arrow_table()
    assert_same_rows(df.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    ("name", "raw", "start", "table"),
    [
        (
            "stream_upsert_prices",
            PRICE_FEED,
            prices.start_price_upserts,
            prices.FED_PRICES,
        ),
        (
            "stream_next_bar_features",
            PRICE_FEED,
            prices.start_next_bar_features,
            prices.NEXT_BAR_FEATURES,
        ),
        (
            "stream_load_earnings",
            API_RESPONSES,
            responses.start_report_upserts,
            responses.LANDED_REPORTS,
        ),
        (
            "stream_fetch_health",
            API_RESPONSES,
            responses.start_fetch_health,
            responses.FETCH_HEALTH,
        ),
    ],
    ids=["prices", "next_bar_features", "reports", "fetch_health"],
)
def test_stream_matches_batch_result_despite_reordering_and_crashes(
    sample, store, deliver_badly, name, raw, start, table
):
    deliver_badly(sample, raw, lambda stream: start(stream, store))
    assert_matches_sql(store.read(table), name, sample)


def test_features_from_bounded_state_match_full_history(
    spark, rough, folder, store, tmp_path
):
    history = pq.read_table(rough.path(DAILY_PRICES)).to_pylist()
    null_bars = [
        bar(symbol, offset, None, volume=None)
        for symbol in ("HOT", "MUTE")
        for offset in range(640, 755)
    ]
    batches = [
        [record for record in history if record["date"] < day(600)],
        [record for record in history if day(600) <= record["date"] < day(755)],
        [
            *null_bars[:-1],
            bar("MUTE", 754),
            bar("THIN", 1),
            bar("BLANK", 400, 7.0),
            bar("HALTED", 679, 9.0),
        ],
    ]
    landing, latest_bars = LandingFolder(spark, tmp_path / "landing", PRICE_FEED), {}
    for feed_id, batch in enumerate(batches):
        landing.land([record | {"feed_id": feed_id} for record in batch])
        prices.start_next_bar_features(landing.stream(), store).awaitTermination()
        latest_bars |= {(record["symbol"], record["date"]): record for record in batch}

    n_bars = Counter(symbol for symbol, _ in latest_bars)
    full_source = folder(
        daily_prices=[*latest_bars.values(), *(bar(symbol, 999) for symbol in n_bars)]
    )
    expected_df = with_bar_features(inputs.bars(full_source.read(DAILY_PRICES))).filter(
        F.col("date") == day(999)
    )
    streamed_df = store.read(prices.NEXT_BAR_FEATURES)
    columns = ["symbol", "pre_close", *BAR_FEATURES]
    assert_same_rows(
        streamed_df.select(columns).toArrow(), expected_df.select(columns).toArrow()
    )
    assert dict(collect_rows(streamed_df, "symbol", "n_bars")) == n_bars
    state_df = store.read(
        build_tail_table(prices.bars_behind(prices.NEXT_BAR_FEATURES, FeatureConfig()))
    )
    assert (
        max(len(state.bars) for state in state_df.collect())
        <= FEATURE_LOOKBACK_BARS + 2
    )


def test_feature_stream_shuffles_each_new_bar_at_most_three_times(
    folder, store, shuffles
):
    source = folder(price_feed=[make_feed_record(i, "A", i) for i in range(2000)])
    prices.start_next_bar_features(source.stream(PRICE_FEED), store).awaitTermination()
    assert collect_rows(store.read(prices.NEXT_BAR_FEATURES), "symbol", "n_bars") == [
        ("A", 2000)
    ]
    assert 2000 < sum(shuffles) < 3 * 2000 + 2 * FEATURE_LOOKBACK_BARS


def test_feature_stream_handles_duplicate_and_incomplete_records(
    spark, store, tmp_path
):
    null_symbol_records = [
        make_feed_record(1, None, 1, 5.0),
        make_feed_record(2, None, 2, 6.0),
    ]
    first_batch = [
        *null_symbol_records,
        make_feed_record(3, "A", 1, 7.0),
        make_feed_record(4, "A", 2, None),
        make_feed_record(5, "B", 1, date=None),
    ]
    late_records = [
        make_feed_record(6, "A", 0, 8.0),
        make_feed_record(7, "A", 2, 9.0, loaded_at=None),
    ]
    landing = LandingFolder(spark, tmp_path / "landing", PRICE_FEED)
    for batch, n_bars in [
        (first_batch * 2, 2),
        ([], 2),
        ([*late_records, *first_batch], 3),
    ]:
        landing.land(batch)
        prices.start_next_bar_features(landing.stream(), store).awaitTermination()
        features = collect_rows(
            store.read(prices.NEXT_BAR_FEATURES),
            "symbol",
            "n_bars",
            "last_date",
            "pre_close",
        )
        assert features == [(None, 2, day(2), 6.0), ("A", n_bars, day(2), None)]


def test_label_stream_inserts_updates_and_retracts_label(
    spark, folder, store, tmp_path
):
    source = folder(
        daily_prices=[bar("A", 0), bar("A", 1)], earnings_calendar=[make_report("A", 1)]
    )
    landing = LandingFolder(spark, tmp_path / "landing", PRICE_FEED)
    steps = [
        (make_feed_record(1, "A", 5, 110.0), [(110.0,)]),
        (make_feed_record(3, "A", 2, 120.0), [(120.0,)]),
        (make_feed_record(4, "A", 2, None), []),
        (make_feed_record(2, "A", 2, 130.0), []),
    ]
    for record, expected_opens in steps:
        landing.land([record])
        prices.start_gap_labels(landing.stream(), source, store).awaitTermination()
        assert (
            collect_rows(prices.current_gap_labels(store), "next_open")
            == expected_opens
        )


def test_label_stream_shuffles_at_most_three_times_and_prunes_unused_columns(
    spark, folder, store, shuffles
):
    feed = [make_feed_record(i, "A", i) for i in range(2000)]
    source = folder(price_feed=feed, earnings_calendar=[make_report("A", 7)])
    prices.start_gap_labels(source.stream(PRICE_FEED), source, store).awaitTermination()
    assert collect_rows(prices.current_gap_labels(store), "report_date") == [(day(7),)]
    assert 2000 < sum(shuffles) < 3 * 2000 + 100
    (part,) = store.parts(prices.bars_behind(prices.GAP_LABELS, FeatureConfig()))
    assert not {"high", "low", "volume"} & set(spark.read.parquet(part.path).columns)


@pytest.mark.parametrize(
    ("close_column", "pre_close"), [("close", 80.0), ("adj_close", 40.0)]
)
def test_label_stream_handles_duplicate_and_incomplete_records(
    spark, folder, store, tmp_path, close_column, pre_close
):
    stored_bars = [
        bar(symbol, offset, 80.0, adj_close=40.0)
        for symbol in ("A", "B", None)
        for offset in range(3)
    ]
    source = folder(
        daily_prices=stored_bars * 2,
        earnings_calendar=[make_report(symbol, 1) for symbol in ("A", "B", None)] * 2,
    )
    feed = [
        make_feed_record(1, "A", 2, 90.0),
        make_feed_record(2, "A", 2, date=None),
        make_feed_record(3, "B", 2, None),
        make_feed_record(4, None, 2),
    ]
    landing = LandingFolder(spark, tmp_path / "landing", PRICE_FEED)
    config = FeatureConfig(close_column=close_column)
    for batch in (feed * 2, [], [make_feed_record(5, "A", 2, 70.0, loaded_at=None)]):
        landing.land(batch)
        prices.start_gap_labels(
            landing.stream(), source, store, config=config
        ).awaitTermination()
        assert collect_rows(
            prices.current_gap_labels(store), "symbol", "pre_close", "next_open"
        ) == [("A", pre_close, 90.0)]


def test_label_stream_resumes_from_store_with_full_bar_schema(
    spark, folder, store, tmp_path, monkeypatch
):
    source = folder(
        daily_prices=[bar("A", 0), bar("A", 1)], earnings_calendar=[make_report("A", 1)]
    )
    landing = LandingFolder(spark, tmp_path / "landing", PRICE_FEED)
    full_schema_table = replace(
        prices.bars_behind(prices.NEXT_BAR_FEATURES, FeatureConfig()),
        name="gap_labels_bars",
    )
    with monkeypatch.context() as patch:
        patch.setattr(prices, "bars_behind", lambda *_: full_schema_table)
        landing.land([make_feed_record(1, "A", 2, 110.0)])
        prices.start_gap_labels(landing.stream(), source, store).awaitTermination()
    landing.land([make_feed_record(2, "A", 0, 105.0)])
    prices.start_gap_labels(landing.stream(), source, store).awaitTermination()
    assert collect_rows(prices.current_gap_labels(store), "pre_close", "next_open") == [
        (105.0, 110.0)
    ]


def test_label_stream_reads_price_history_only_for_new_reports(
    spark, folder, store, tmp_path, monkeypatch
):
    stored_bars = [bar("A", offset, 100.0) for offset in range(0, 300, 3)]
    initial_source = folder(
        daily_prices=stored_bars, earnings_calendar=[make_report("A", 150)]
    )
    updated_source = folder(
        daily_prices=stored_bars,
        earnings_calendar=[make_report("A", 30), make_report("A", 150)],
    )
    history_table = prices.bars_behind(prices.GAP_LABELS, FeatureConfig())
    tables_read = set()

    def track_reads(read):
        return lambda source, table, *args: tables_read.add(table.name) or read(
            source, table, *args
        )

    for source_class in (ParquetFolder, Transaction):
        monkeypatch.setattr(source_class, "read", track_reads(source_class.read))
    landing = LandingFolder(spark, tmp_path / "landing", PRICE_FEED)
    history_table_names = {DAILY_PRICES.name, history_table.name}
    steps = [
        (
            initial_source,
            [make_feed_record(1, "A", 152, 110.0), make_feed_record(2, "A", 31, 90.0)],
            history_table_names,
            {150: 110.0},
        ),
        (
            initial_source,
            [
                make_feed_record(3, "A", 151, 120.0),
                make_feed_record(4, "A", 152, 130.0),
            ],
            set(),
            {150: 120.0},
        ),
        (
            updated_source,
            [make_feed_record(5, "A", 400, 140.0)],
            history_table_names,
            {30: 90.0, 150: 120.0},
        ),
    ]
    for source, records, expected_reads, expected_opens in steps:
        tables_read.clear()
        landing.land(records)
        prices.start_gap_labels(landing.stream(), source, store).awaitTermination()
        labels = dict(
            collect_rows(prices.current_gap_labels(store), "report_date", "next_open")
        )
        assert labels == {
            day(offset): price for offset, price in expected_opens.items()
        }
        assert tables_read & history_table_names == expected_reads
    (state,) = store.read(build_report_bars_table(history_table)).collect()
    assert sorted(state_bar.date for state_bar in state.bars) == [
        day(offset) for offset in (0, 27, 30, 31, 147, 150, 151, 400)
    ]


def test_predictions_are_written_exactly_once_and_match_batch(
    spark, rough, store, deliver_badly, tmp_path
):
    model_folder = str(tmp_path / "models")
    fit_linear_bundle(split_events(rough)).save(spark, model_folder)
    deliver_badly(
        rough,
        SCORING_REQUESTS,
        lambda stream: requests.start_predictions(stream, rough, model_folder, store),
    )

    written_df = spark.read.parquet(
        *(part.path for part in store.parts(requests.PREDICTIONS))
    )
    expected_df = predict(rough.read(SCORING_REQUESTS), rough, model_folder)
    assert_same_rows(
        written_df.select(*PREDICTION_COLUMNS).toArrow(),
        expected_df.select(*PREDICTION_COLUMNS).toArrow(),
    )
