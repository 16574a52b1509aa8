"""Streaming queries that process all available input and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapline.features.inputs import REPORT_FIGURES
from gapline.plans.train import fit_linear_bundle, split_events
from gapline.schemas import API_RESPONSES, PRICE_FEED, SCORING_REQUESTS
from gapline.session import scratch_folder
from gapline.sources.store import Store
from gapline.sources.tables import ParquetFolder
from gapline.streaming import prices, requests, responses


def stream_upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed bars into a price table, handling late, duplicate and out-of-order versions."""
    store = Store.scratch(spark)
    prices.start_price_upserts(
        ParquetFolder(spark, data_dir).stream(PRICE_FEED), store
    ).awaitTermination()
    return store.read(prices.FED_PRICES)


def stream_next_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each symbol's price features for its next trading day as bars arrive."""
    store = Store.scratch(spark)
    prices.start_next_bar_features(
        ParquetFolder(spark, data_dir).stream(PRICE_FEED), store
    ).awaitTermination()
    features = store.read(prices.NEXT_BAR_FEATURES)
    return features.select(
        "symbol", "n_bars", "last_date", "pre_close", "ret_5d_pre", "vol_21d_pre"
    )


def stream_realized_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label earnings reports with their realized gap as the surrounding bars arrive or are corrected."""
    source = ParquetFolder(spark, data_dir)
    store = Store.scratch(spark)
    prices.start_gap_labels(source.stream(PRICE_FEED), source, store).awaitTermination()
    return prices.current_gap_labels(store)


def stream_load_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports into an earnings calendar as vendor responses arrive."""
    store = Store.scratch(spark)
    responses.start_report_upserts(
        ParquetFolder(spark, data_dir).stream(API_RESPONSES), store
    ).awaitTermination()
    return store.read(responses.LANDED_REPORTS).select(
        "symbol", "report_date", *REPORT_FIGURES.values(), "response_id"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vendor API calls, throttling and failures by endpoint and hour."""
    store = Store.scratch(spark)
    responses.start_fetch_health(
        ParquetFolder(spark, data_dir).stream(API_RESPONSES), store
    ).awaitTermination()
    return store.read(responses.FETCH_HEALTH)


def stream_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear models, then use them to score each streamed request once."""
    source = ParquetFolder(spark, data_dir)
    store = Store.scratch(spark)
    model_folder = scratch_folder(spark)
    fit_linear_bundle(split_events(source)).save(spark, model_folder)
    requests.start_predictions(
        source.stream(SCORING_REQUESTS), source, model_folder, store
    ).awaitTermination()
    predictions = store.read(requests.PREDICTIONS)
    return predictions.select(
        "request_id",
        "symbol",
        "effective_date",
        "status",
        "prob_up",
        "prob_down",
        "expected_ret",
    )
