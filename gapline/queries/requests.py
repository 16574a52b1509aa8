"""Date resolution, model inputs and predictions for what-if requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.features import requests
from gapline.features.inputs import REPORT_FIGURES
from gapline.features.names import FEATURES, RATING_FEATURES, SNAPSHOT_FEATURES
from gapline.ingest.earnings import get_latest_live_responses, build_live_histories
from gapline.plans.predict import (
    PREDICTION_COLUMNS,
    predict_live,
    score_requests,
    build_surprise_scenarios,
    with_live_reports,
)
from gapline.plans.train import fit_linear_bundle, split_events
from gapline.plans.workflow import run_workflow, train_and_predict
from gapline.schemas import (
    API_RESPONSES,
    DAILY_PRICES,
    EARNINGS_CALENDAR,
    FUNDAMENTALS,
    SCORING_REQUESTS,
    SYMBOLS,
)
from gapline.session import scratch_folder
from gapline.sources.store import Store
from gapline.sources.tables import ParquetFolder, TableSource

# Surprise steps for the what-if grid, as a percentage of each estimate.
EPS_STEPS = (-20, -10, 0, 10, 20)
REVENUE_STEPS = (-5, 0, 5)


def resolve_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a trading day in the exact, on-or-before and nearest modes."""
    source = ParquetFolder(spark, data_dir)
    resolved = requests.resolve_dates(
        _read_distinct_requests(source), source, all_modes=True
    )
    return resolved.select(
        "request_id",
        "mode",
        "symbol",
        "requested_date",
        "effective_date",
        "date_gap_days",
        "status",
    )


def request_scenario_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's window of bars and reports, with its what-if overrides applied."""
    source = ParquetFolder(spark, data_dir)
    histories = requests.build_scenario_histories(
        _read_distinct_requests(source), source
    )
    return histories.select(
        "request_id",
        "date",
        "close",
        "volume",
        "is_effective",
        *REPORT_FIGURES,
        "is_earnings_day",
    )


def request_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valuation, rating and snapshot values as of the day before each valid request's trading day."""
    source = ParquetFolder(spark, data_dir)
    asof_cols = (
        "dcf_date",
        "dcf_value",
        "dcf_stock_price",
        "ratings_date",
        *RATING_FEATURES,
    )
    fundamentals = requests.get_request_fundamentals(
        _read_distinct_requests(source), source
    )
    return fundamentals.select(
        "request_id", "symbol", "effective_date", *asof_cols, *SNAPSHOT_FEATURES
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 66 features, in model order, for each valid request."""
    return _get_usable_requests(ParquetFolder(spark, data_dir)).select(
        "request_id", "symbol", "effective_date", *FEATURES
    )


def stored_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same rows as ``request_features`` from a store, pruning the price table's year partitions."""
    source = ParquetFolder(spark, data_dir)
    store = Store.scratch(spark).adopt(
        source, (EARNINGS_CALENDAR, SCORING_REQUESTS, *FUNDAMENTALS)
    )
    store.replace({DAILY_PRICES: source.read(DAILY_PRICES)})
    return _get_usable_requests(store).select(
        "request_id", "symbol", "effective_date", *FEATURES
    )


def request_input_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 main prediction inputs for each valid request."""
    return _build_input_snapshot(ParquetFolder(spark, data_dir))


def live_input_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 main prediction inputs, with the vendor's live earnings overriding the stored calendar."""
    source = ParquetFolder(spark, data_dir)
    return _build_input_snapshot(with_live_reports(source, source.read(API_RESPONSES)))


def request_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports within each request's window, taken from its symbol's latest live response."""
    source = ParquetFolder(spark, data_dir)
    reports = build_live_histories(
        get_latest_live_responses(source.read(API_RESPONSES))
    )
    window_reports = requests.join_window(
        _read_distinct_requests(source), reports
    ).withColumnRenamed("date", "report_date")
    return window_reports.select(
        "request_id", "report_date", "symbol", "response_id", "pos", *REPORT_FIGURES
    )


def predict_from_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear models' predictions and selected inputs, using only stored prices and live reports."""
    source = ParquetFolder(spark, data_dir)
    model_folder = scratch_folder(spark)
    fit_linear_bundle(split_events(source)).save(spark, model_folder)
    predictions = predict_live(
        source.read(SCORING_REQUESTS), source.read(API_RESPONSES), source, model_folder
    )
    request_cols = ("request_id", "symbol", "effective_date", "status")
    input_cols = (
        "n_live_reports",
        "eps_surprise_pct",
        "rev_surprise_pct",
        "eps_qoq",
        "rev_yoy",
        "eps_ttm",
    )
    return predictions.select(
        *request_cols, *input_cols, "prob_up", "prob_down", "expected_ret"
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then predict each request's upward gap probability and expected return."""
    source = ParquetFolder(spark, data_dir)
    model_folder = scratch_folder(spark)
    return train_and_predict(
        source.read(SCORING_REQUESTS), source, model_folder
    ).select(*PREDICTION_COLUMNS)


def rebuild_train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end workflow: load the raw input, train on the loaded data and score the requests."""
    source = ParquetFolder(spark, data_dir)
    store = Store.scratch(spark).adopt(source, [SYMBOLS, *FUNDAMENTALS])
    predictions = run_workflow(store, source, scratch_folder(spark))
    return predictions.select(
        "request_id", "symbol", "effective_date", "status", "prob_up", "expected_ret"
    )


def what_if_surprise_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's latest report with the linear models over a grid of EPS and revenue surprises."""
    source = ParquetFolder(spark, data_dir)
    events = split_events(source)
    predictions = score_requests(
        build_surprise_scenarios(events, EPS_STEPS, REVENUE_STEPS),
        source,
        fit_linear_bundle(events),
    )
    return predictions.select(
        "symbol",
        "eps_step",
        "rev_step",
        "date",
        "eps",
        "rev",
        "prob_up",
        "expected_ret",
    )


def _read_distinct_requests(source: TableSource) -> DataFrame:
    return requests.deduplicate_requests(source.read(SCORING_REQUESTS))


def _get_usable_requests(source: TableSource) -> DataFrame:
    return requests.featured_requests(_read_distinct_requests(source), source).filter(
        F.col("status") == requests.STATUS_OK
    )


def _build_input_snapshot(source: TableSource) -> DataFrame:
    snapshot = _get_usable_requests(source).select(
        "request_id", "effective_date", *requests.SNAPSHOT_INPUTS
    )
    return snapshot.withColumn("piotroski_score", F.col("piotroski_score").cast("int"))
