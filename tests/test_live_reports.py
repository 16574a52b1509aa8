"""Tests for scoring from the vendor's live earnings responses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapline.config import Config, RequestConfig
from gapline.plans.predict import predict, predict_live
from gapline.plans.train import fit_linear_bundle, split_events
from gapline.queries import requests
from gapline.queries.sql import build_statement
from gapline.schemas import API_RESPONSES, SCORING_REQUESTS
from tests.support import (
    assert_same_rows,
    bar,
    connect_duckdb,
    day,
    moment,
    make_report,
    make_request,
    make_response,
    collect_rounded_rows,
)

YEARS_LATER = moment(3 * 365 * 24 * 60)


def live(response_id, symbol, *records):
    """Build a live response from (day offset, EPS[, symbol]) records, fetched long after their report dates."""
    body = [
        dict(zip(("date", "eps", "symbol"), (str(day(offset)), *rest)))
        for offset, *rest in records
    ]
    return make_response(
        response_id, "earnings_live", symbol, body, fetched_at=YEARS_LATER
    )


def test_live_report_overrides_stored_report_regardless_of_fetch_time(folder):
    source = folder(
        daily_prices=[bar("A", offset) for offset in (0, 90)],
        earnings_calendar=[make_report("A", 0, 3.5), make_report("A", 90, 1.0)],
        api_responses=[live(1, "A", (90, 7.0))],
        scoring_requests=[make_request(1, "A", 90)],
    )
    assert collect_rounded_rows(
        requests.live_input_snapshot(source.spark, source.root), "eps", "eps_qoq"
    ) == [(7.0, 1.0)]


def test_request_uses_only_in_window_reports_from_latest_valid_response(folder):
    latest_response = live(
        2, "A", (-1, 1), (0, 2), (0, None), (9, 3, "OTHER"), (455, 4), (456, 5)
    )
    error_response = make_response(
        3, "earnings_live", "A", {"error": "limit"}, fetched_at=YEARS_LATER
    )
    source = folder(
        api_responses=[
            live(1, "A", (5, 9)),
            latest_response,
            error_response,
            live(4, "B", (5, 9)),
            live(5, "B"),
        ],
        scoring_requests=[
            make_request(1, "A", 450),
            make_request(1, "A", 450),
            make_request(2, "B", 9),
            make_request(3, "OTHER", 9),
        ],
    )
    reports_df = requests.request_live_reports(source.spark, source.root)
    assert collect_rounded_rows(
        reports_df, "request_id", "report_date", "response_id", "pos", "eps"
    ) == [
        (1, day(0), 2, 2, None),
        (1, day(455), 2, 4, 4.0),
    ]


def test_live_predictions_use_saved_lookback_and_ignore_stored_reports(
    folder, rough, tmp_path
):
    config = Config(requests=RequestConfig(lookback_days=50))
    fit_linear_bundle(split_events(rough), config).save(rough.spark, str(tmp_path))
    bars = [
        bar(symbol, offset)
        for symbol in ("A", "EMPTY", "SILENT")
        for offset in (0, 40, 60, 90)
    ]
    request_rows = [
        make_request(request_id, symbol, 90)
        for request_id, symbol in enumerate(["A", "EMPTY", "SILENT", "UNKNOWN"])
    ]
    source = folder(
        daily_prices=bars,
        earnings_calendar=[make_report("A", 60, 9.0), make_report("EMPTY", 90)],
        api_responses=[
            live(1, "A", (0, 1.0), (40, 2.0), (41, 8.0), (90, 3.0)),
            live(2, "EMPTY"),
        ],
        scoring_requests=[*request_rows, make_request(4, "A", 90, eps_actual=1.0)],
    )
    requests_df = source.read(SCORING_REQUESTS)
    live_scores_df = predict_live(
        requests_df, source.read(API_RESPONSES), source, str(tmp_path)
    ).cache()
    actual_df = live_scores_df.select(
        "request_id",
        "status",
        "n_live_reports",
        "eps",
        "eps_qoq",
        F.isnull("prob_up").alias("none"),
    )
    assert collect_rounded_rows(actual_df) == [
        (0, "ok", 3, 3.0, 0.5, False),
        (1, "ok", 0, None, None, False),
        (2, "no_live_response", None, None, None, True),
        (3, "no_prices", None, None, None, True),
        (4, "ok", 3, 1.0, -0.5, False),
    ]

    report_rows = [
        {"symbol": "A", "report_date": day(offset), "eps_actual": eps}
        for offset, eps in ((40, 2.0), (90, 3.0))
    ]
    stored_scores_df = predict(
        requests_df,
        folder(daily_prices=bars, earnings_calendar=report_rows),
        str(tmp_path),
    )
    live_prob, stored_prob = (
        df.filter("request_id = 0").first().prob_up
        for df in (live_scores_df, stored_scores_df)
    )
    assert live_prob == pytest.approx(stored_prob)


def test_live_prediction_features_match_reference_sql(sample):
    scored_df = requests.predict_from_live_reports(sample.spark, sample.root).filter(
        "status = 'ok'"
    )
    with connect_duckdb(sample.root) as connection:
        expected = connection.sql(
            build_statement("live_request_features")
        ).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(
        scored_df.filter(F.col("prob_up").between(0, 1))
        .select(expected.column_names)
        .toArrow(),
        expected,
    )
