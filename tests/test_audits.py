"""Tests for the audit and lookup queries, using small tables with hand-computed results."""

from __future__ import annotations

import math

import pytest

from gapline.queries import analysis, exports, features, loading, requests
from tests.support import (
    bar,
    day,
    make_feed_record,
    moment,
    make_report,
    make_request,
    make_response,
    collect_rounded_rows,
)


@pytest.fixture
def run(folder):
    """Return a helper that runs a query on the given records and collects the selected columns (default: all)."""

    def run_query(query, *columns, **tables):
        source = folder(**tables)
        return collect_rounded_rows(query(source.spark, source.root), *columns)

    return run_query


def make_dated_record(symbol, day_offset, **values):
    return {"symbol": symbol, "date": day(day_offset), "loaded_at": moment(), **values}


def make_csv_lines(file_id, table_name, day_offset, *lines):
    file_metadata = {
        "file_id": file_id,
        "export_date": day(day_offset),
        "file_name": f"{table_name}.csv",
    }
    return [
        file_metadata | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(["header", *lines], start=1)
    ]


def test_price_jump_threshold_is_exclusive_and_null_ends_flat_run(run):
    closes = [100, 150, 75, 37, 56, 56, math.nan, 56, 56, 0, 9]
    bars = [bar("A", offset, close) for offset, close in enumerate(closes)]
    bars.append(bar("B", 3, None, high=1, low=2, volume=0))
    assert run(analysis.price_quality_audit, daily_prices=bars) == [
        ("A", 11, day(0), day(10), 1, 1, 0, 0, 2, 2),
        ("B", 1, day(3), day(3), 1, 0, 1, 1, 0, 0),
    ]


def test_missing_range_requires_trading_day_and_counts_reports_strictly_inside(run):
    bars = [
        *(bar("A", offset, None) for offset in (1, 6, 9)),
        *(bar("B", offset) for offset in (0, 1, 3, 4, 6, 9, 12)),
    ]
    reports = [
        *(make_report("A", offset, None) for offset in (1, 2, 4, 6, 7)),
        make_report("B", 5),
    ]
    missing_ranges = run(
        analysis.missing_trading_days, daily_prices=bars, earnings_calendar=reports
    )
    assert missing_ranges == [("A", day(1), day(6), day(3), 2, 2)]


def test_restatement_affects_target_only_via_previous_close_or_next_open(run):
    bars = [
        *(bar(symbol, offset) for symbol in "AB" for offset in (0, 3, 6)),
        bar("C", 0, None),
    ]
    feed = [
        make_feed_record(1, "A", 0, 5.0),
        make_feed_record(1, "A", 0, 5.0),
        make_feed_record(2, "A", 0) | {"close": None},
    ]
    feed += [
        make_feed_record(3, "A", 6, open=1.0, volume=2),
        make_feed_record(4, "B", 0, open=1.0),
        make_feed_record(5, "B", 6) | {"close": 1},
    ]
    feed += [
        make_feed_record(6, "A", 3),
        make_feed_record(7, "A", 1, 9.0),
        make_feed_record(8, "C", 0, math.nan),
    ]
    reports = [make_report("A", 3), make_report("B", 3)]
    assert run(
        analysis.price_restatements,
        daily_prices=bars,
        price_feed=feed,
        earnings_calendar=reports,
    ) == [
        ("A", day(0), "close", 2, 100.0, None, True),
        ("A", day(6), "open,volume", 1, 100.0, 100.0, True),
        ("B", day(0), "open", 1, 100.0, 100.0, False),
        ("B", day(6), "close", 1, 100.0, 1.0, False),
    ]


def test_hourly_to_daily_rollup_ignores_nulls(run):
    hourly_bars = [
        {"date": "2024-01-01 09:30:00", "high": 12, "low": 9, "close": 11, "volume": 5},
        {"date": "2024-01-01 10:30:00", "open": 10, "high": 11, "low": 8, "volume": 6},
        {"date": "2024-01-02 09:30:00", "close": 1},
    ]
    daily_bar = bar("A", 0, 10, high=12, low=8, volume=0)
    tables = {
        "api_responses": [make_response(1, "hourly", "A", hourly_bars)],
        "daily_prices": [daily_bar],
    }
    assert run(analysis.hourly_daily_reconciliation, **tables) == [
        ("A", day(0), 2, 10, 12, 8, 11, 11, True, 1.1, None, True),
        ("A", day(1), 1, None, None, None, 1, None, False, None, None, None),
    ]


def test_report_attrition_records_first_failing_filter(run):
    reports = [
        make_report("A", 0),
        make_report("A", 1, math.inf),
        make_report("A", 2, eps_estimated=9e-7),
        make_report("A", 10),
    ]
    reports += [
        make_report("A", 11, eps_estimated=1e-6),
        make_report("A", 12),
        make_report("A", 13, None),
    ]
    bars = [bar("A", offset) for offset in range(13)]
    outcomes = [
        row[-1]
        for row in run(
            analysis.report_attrition, daily_prices=bars, earnings_calendar=reports
        )
    ]
    assert outcomes == [
        "no_pre_close",
        "no_eps",
        "no_surprise",
        "no_volatility",
        "kept",
        "no_target",
        "no_bar",
    ]


def test_request_lookback_includes_450_day_boundary(run):
    events = [
        *(("A", offset) for offset in (0, 1, 2, 3, 450, 452)),
        *(("B", offset) for offset in (0, 450, 901)),
    ]
    tables = {
        "daily_prices": [bar(*key) for key in events],
        "earnings_calendar": [make_report(*key) for key in events],
    }
    assert run(analysis.lookback_feature_mismatch, **tables) == [
        ("A", 6, 0, 2, 1, 451),
        ("B", 3, 1, 0, 0, None),
    ]


def test_latest_fundamentals_include_cutoff_date_and_preserve_nulls(run):
    tables = {
        "symbols": [{"symbol": "A"}, {"symbol": "B"}],
        "dcf": [
            make_dated_record("A", 364, dcf=1),
            make_dated_record("A", 365, dcf=math.nan, stock_price=2),
            make_dated_record("A", 366),
            make_dated_record("C", 1),
        ],
        "ratings": [
            make_dated_record("A", -2000, rating=" a"),
            make_dated_record("B", 366, rating="B"),
        ],
    }
    columns = ("symbol", "dcf_date", "dcf_value", "dcf_stock_price", "rating")
    assert run(features.latest_fundamentals, *columns, **tables) == [
        ("A", day(365), None, 2.0, " a"),
        ("B", None, None, None, None),
    ]


def test_csv_line_takes_precedence_over_stored_row_with_same_date(run):
    stored_rows = [
        make_dated_record(symbol, 0, dcf=1.0, stock_price=1.0) for symbol in "ABC"
    ]
    older_lines = make_csv_lines(9, "dcf", 365, "B,2024-01-01,5,5")
    first_file_lines = make_csv_lines(
        1, "dcf", 366, "C,2024-01-01,x,9", "A,2024-01-01,2,2", "A,2024-01-01,2,2"
    )
    last_file_lines = make_csv_lines(
        2, "dcf", 366, "A,2024-01-01,3,3", "A,2024-01-01,4,"
    )
    columns = ("symbol", "dcf_version", "dcf", "stock_price", "rating_version")
    assert run(
        exports.latest_fundamental_versions,
        *columns,
        dcf=stored_rows,
        csv_lines=older_lines + first_file_lines + last_file_lines,
    ) == [
        ("A", day(366), 4.0, None, None),
        ("B", day(366), 1.0, 1.0, None),
        ("C", day(366), 1.0, 1.0, None),
    ]


def test_monetary_values_are_rounded_and_only_ratios_allow_infinity(run):
    lines = [
        "A,1.0000005,2E3,1.0000005,Infinity" + "," * 38,
        "B,NaN" + "," * 41,
        ",1" + "," * 41,
        "C" + "," * 41,
    ]
    csv_lines = make_csv_lines(1, "key_metrics_ttm", 0, *lines)
    values = run(
        exports.read_ttm_metrics_csv, "symbol", "metric", "value", csv_lines=csv_lines
    )
    assert len(values) == 42
    assert [row for row in values if row[-1] is not None] == [
        ("A", "enterprise_value_ttm", 2000.0),
        ("A", "ev_to_sales_ttm", 1.0000005),
        ("A", "market_cap", 1.000001),
    ]


def test_load_summary_counts_incomplete_histories_and_flag_changes(run):
    symbols = [
        {"symbol": "PART"},
        *({"symbol": symbol, "prices_loaded": True} for symbol in ("EMPTY", "LOST")),
    ]
    responses = [
        make_response(
            1,
            "daily",
            "PART",
            [{"date": str(day(offset))} for offset in (0, 0, 1)],
            chunk_seq=0,
        ),
        make_response(2, "daily", "PART", None, chunk_seq=1, status=500),
        make_response(3, "daily", "EMPTY", "[", chunk_seq=0),
        make_response(4, "daily", "EMPTY", [], chunk_seq=0),
        make_response(5, "earnings", "UNLISTED", [{"date": "2024-01-01"}]),
    ]
    assert run(loading.load_summary, symbols=symbols, api_responses=responses) == [
        ("daily", "error", 1, 0, 0, 1),
        ("daily", "no_data", 1, 0, 0, 0),
        ("daily", "ok", 1, 2, 1, 1),
        ("earnings", "error", 3, 0, 0, 0),
        ("earnings", "no_data", 0, 0, 0, 0),
        ("earnings", "ok", 0, 0, 0, 0),
    ]


def test_request_uses_fundamentals_dated_before_effective_date(run):
    tables = {
        "daily_prices": [bar("A", 5), bar("B", 5)],
        "scoring_requests": [
            make_request(1, "A", 15),
            make_request(1, "A", 15),
            make_request(2, "A", 16),
            make_request(3, "B", 0),
        ],
        "dcf": [
            make_dated_record("A", -900, dcf=1.0),
            make_dated_record("A", 5, dcf=2.0),
        ],
        "ratings": [
            make_dated_record("A", 3, price_to_book_score=3),
            make_dated_record("A", 4),
        ],
        "scores": [{"symbol": "A", "market_cap": 7}],
    }
    columns = (
        "request_id",
        "effective_date",
        "dcf_value",
        "ratings_date",
        "price_to_book_score",
        "market_cap",
    )
    assert run(requests.request_fundamentals, *columns, **tables) == [
        (1, day(5), 1.0, day(4), None, 7.0),
        (3, day(5), None, None, None, None),
    ]


def test_scenario_history_has_inclusive_bounds_and_overrides_one_bar(run):
    tables = {
        "daily_prices": [bar("A", offset) for offset in (-1, 0, 448, 455, 456)],
        "earnings_calendar": [make_report("A", 0, 2.0), make_report("A", 448, None)],
        "scoring_requests": [
            make_request(1, "A", 450, eps_actual=0.0, eps_est=math.nan),
            make_request(2, "A", 200),
        ],
    }
    columns = (
        "request_id",
        "date",
        "is_effective",
        "eps",
        "eps_est",
        "is_earnings_day",
    )
    assert run(requests.request_scenario_history, *columns, **tables) == [
        (1, day(0), False, 2.0, 1.0, True),
        (1, day(448), True, 0.0, 1.0, True),
        (1, day(455), False, None, None, False),
    ]
