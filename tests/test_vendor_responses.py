"""Tests for loading vendor responses. All response bodies, including the malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from gapline.ingest import earnings, listing, prices, status
from gapline.plans import load
from gapline.queries import loading, streams
from gapline.schemas import (
    API_RESPONSES,
    DAILY_PRICES,
    EARNINGS_CALENDAR,
    PRICE_FEED,
    SYMBOLS,
)
from gapline.sources.responses import calls
from tests.support import (
    bar,
    collect_column,
    day,
    make_feed_record,
    moment,
    make_report,
    make_response,
    collect_rows,
)

RECORD = '{"date": "2024-01-01", "close": 1}'


def symbol(ticker, **overrides):
    return {
        "symbol": ticker,
        "name": f"{ticker} Inc",
        "updated_at": moment(),
        **overrides,
    }


def test_parses_success_flag_and_elements_from_response_body(folder):
    expected_by_body = {
        f"[{RECORD}]": (True, 1),
        f'\n {{"historical": [{RECORD}, {RECORD}]}}': (True, 2),
        f'[null, "x", 0, [], {RECORD}]': (True, 5),
        '[{"close": 1, "close": 2}]': (True, 1),
        RECORD: (True, None),
        f'{{"historical": {RECORD}}}': (True, None),
        '{"historical": "[{}]"}': (True, None),
        '"[{}]"': (True, None),
        "null": (True, None),
        f"[{RECORD}": (False, None),
        f"[{RECORD}] trailing": (False, None),
        f"[{RECORD}]]": (False, None),
        f"[{RECORD}],[1]": (False, None),
        "[{'date': '2024-01-01'}]": (False, None),
        "<html>busy</html>": (False, None),
        "": (False, None),
        None: (False, None),
    }
    source = folder(
        api_responses=[
            make_response(response_id, "daily", "A", body)
            for response_id, body in enumerate(expected_by_body)
        ]
    )
    parsed = (
        calls(source.read(API_RESPONSES), prices.DAILY).orderBy("response_id").collect()
    )
    assert (
        dict(
            zip(
                expected_by_body,
                (
                    (call.succeeded, call.elements and len(call.elements))
                    for call in parsed
                ),
            )
        )
        == expected_by_body
    )


def test_each_element_gets_exactly_one_classification(folder):
    body = [
        RECORD,
        {"date": " "},
        {"Date": "2024-01-01"},
        {"date": 20240101},
        {"date": "2024-01-01"},
    ]
    responses = [
        make_response(1, "daily", None, body),
        make_response(2, "daily", None, [{"date": " 2024-01-01"}]),
    ]
    classified_df = prices.classify_records(
        folder(api_responses=responses).read(API_RESPONSES)
    )
    expected = ["not_object", "undated", "undated", "bad_date", "superseded", "kept"]
    assert [
        outcome
        for *_, outcome in collect_rows(classified_df, "response_id", "pos", "fate")
    ] == expected


@pytest.fixture
def landed(folder):
    """Build a source with four listed symbols: A has rows, B has no data, C failed and D was never fetched."""
    original_body = [
        {"date": "2024-01-01", "close": 1, "open": 1},
        {"date": "2024-02-30"},
        {"date": None},
        7,
    ]
    restated_body = [
        {"date": "2024-01-01", "close": 5},
        {"date": "2024-01-01", "close": "2.5", "symbol": "OTHER"},
    ]
    return folder(
        symbols=[
            symbol(ticker, prices_loaded=True, earnings_loaded=True)
            for ticker in ("A", "B", "C", "D")
        ],
        daily_prices=[bar("D", 0)],
        api_responses=[
            make_response(
                9, "daily", "A", original_body, fetched_at=moment(0), chunk_seq=4
            ),
            make_response(1, "daily", "A", restated_body, chunk_seq=4),
            make_response(2, "daily", "A", original_body, status=500, chunk_seq=3),
            make_response(3, "daily", "B", None, status=None, chunk_seq=4),
            make_response(4, "daily", "B", {"error": "none"}, chunk_seq=4),
            make_response(5, "daily", "C", "["),
            make_response(6, "daily", "UNLISTED", original_body),
        ],
    )


def test_reload_overwrites_table_and_sets_load_flags(landed, store):
    store.adopt(landed, [SYMBOLS, DAILY_PRICES])
    for _ in range(2):
        counts = load.reload_history(
            store, landed.read(API_RESPONSES), status.PRICE_HISTORY
        )
        assert counts == load.ReloadCounts(ok=1, no_data=1, error=2, undated_records=2)
        assert collect_rows(
            store.read(DAILY_PRICES), "symbol", "date", "open", "close"
        ) == [("A", day(0), None, 2.5)]
        assert collect_column(store.read(SYMBOLS), "prices_loaded", by="symbol") == [
            True,
            True,
            False,
            False,
        ]
    assert all(
        row.earnings_loaded and row.name and row.updated_at > moment()
        for row in store.read(SYMBOLS).collect()
    )


@pytest.mark.parametrize(
    ("limit", "flags"), [(0, [False] * 4), (1, [True, False, False, False])]
)
def test_reload_with_limit_clears_remaining_symbols(landed, store, limit, flags):
    store.adopt(landed, [SYMBOLS, DAILY_PRICES])
    load.reload_history(store, landed.read(API_RESPONSES), status.PRICE_HISTORY, limit)
    assert store.read(DAILY_PRICES).count() == limit
    assert collect_column(store.read(SYMBOLS), "prices_loaded", by="symbol") == flags


def test_interrupted_reload_leaves_table_and_flags_unchanged(
    landed, store, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    store.adopt(landed, [SYMBOLS, DAILY_PRICES])
    monkeypatch.setattr(load, "with_load_flags", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        load.reload_history(store, landed.read(API_RESPONSES), status.PRICE_HISTORY)
    assert all(
        collect_rows(store.read(table)) == collect_rows(landed.read(table))
        for table in (SYMBOLS, DAILY_PRICES)
    )


def test_updates_both_load_flags_from_fetch_statuses(landed, store):
    load.update_load_flags(store.adopt(landed, [SYMBOLS]), landed.read(API_RESPONSES))
    assert collect_rows(
        store.read(SYMBOLS), "name", "prices_loaded", "earnings_loaded"
    )[1:3] == [
        ("B Inc", True, False),
        ("C Inc", False, False),
    ]


def test_last_chunk_ends_on_last_day_of_end_year(landed):
    missing_df = status.find_missing_chunks(
        landed.read(SYMBOLS), landed.read(API_RESPONSES), end_year=2024
    )
    assert collect_rows(
        missing_df.filter("symbol = 'A'"), "chunk_seq", "n_attempts", "last_status"
    )[-1] == (3, 1, 500)
    assert collect_rows(missing_df.filter("chunk_seq = 4"), "symbol", "to_date") == [
        ("C", day(365)),
        ("D", day(365)),
    ]


def test_load_symbols_updates_names_and_preserves_flags(folder, store):
    entries = [
        {"symbol": "A", "companyName": "Outdated"},
        {"symbol": "A", "companyName": "", "name": "Renamed"},
        {"symbol": "a", "companyName": " "},
        {"symbol": ""},
    ]
    stored_symbols = [symbol("A", prices_loaded=True), symbol("B")]
    source = folder(
        symbols=stored_symbols,
        api_responses=[make_response(1, "listing", None, entries)],
    )
    store.adopt(source, [SYMBOLS])
    for _ in range(2):
        load.load_symbols(store, source.read(API_RESPONSES))
        actual = collect_rows(store.read(SYMBOLS), "symbol", "name", "prices_loaded")
        assert actual == [
            ("A", "Renamed", True),
            ("B", "B Inc", None),
            ("a", " ", None),
        ]
    assert [
        updated_at == moment()
        for updated_at in collect_column(store.read(SYMBOLS), "updated_at", by="symbol")
    ] == [False, True, False]


def test_universe_ignores_exchange_case_and_requires_boolean_active_flag(folder):
    flags = [True, "true", 1, None]
    entries = [{"exchange": "BÖRSE", "isActivelyTrading": flag} for flag in flags] + [
        {"isActivelyTrading": True}
    ]
    responses_df = folder(
        api_responses=[make_response(1, "listing", None, entries)]
    ).read(API_RESPONSES)
    universes = {
        "active": listing.Universe("börse", active=True),
        "all": listing.Universe(exchange=""),
    }
    members = collect_rows(
        listing.get_universe_members(responses_df, universes), "universe", "pos"
    )
    assert members == [("active", 0), *(("all", pos) for pos in range(5))]


def test_live_response_uses_first_matching_key_even_when_null(folder):
    body = [
        {"Date": "2024-12-30", "eps": None, "epsActual": 1.0},
        {"Date": "2024-12-31", "Eps": 2.0, "Revenue": "3"},
    ]
    out_of_window_body = [
        {"date": "2025-01-07", "eps": 1},
        {"date": "2023-10-08", "eps": 1},
    ]
    bodies = [body, out_of_window_body, {"historical": body}, "["]
    responses = [
        make_response(response_id, "earnings_live", "A", body)
        for response_id, body in enumerate(bodies)
    ]
    responses_df = folder(api_responses=responses).read(API_RESPONSES)
    recent_df = earnings.filter_to_fetch_window(
        earnings.parse_live_reports(responses_df)
    )
    assert collect_rows(recent_df, "symbol", "eps", "rev") == [
        ("A", None, None),
        ("A", None, 3.0),
    ]
    assert earnings.parse_live_reports(responses_df).count() == 4
    assert collect_column(
        earnings.find_live_errors(responses_df), "error", by="response_id"
    ) == ["not_an_array", "invalid_json"]


def test_hourly_date_range_is_inclusive(folder):
    body = [{"date": f"2024-01-0{i} 15:30:00", "close": i} for i in range(1, 5)]
    responses_df = folder(api_responses=[make_response(1, "hourly", "A", body)]).read(
        API_RESPONSES
    )
    assert collect_rows(
        prices.parse_hourly_bars(responses_df, day(1), day(2)), "close"
    ) == [(2.0,), (3.0,)]


def test_upserts_are_idempotent(folder, store):
    source = folder(
        symbols=[symbol("A")],
        daily_prices=[bar("A", 0), bar("A", 1)],
        earnings_calendar=[make_report("A", 0), make_report("A", 90)],
        price_feed=[
            make_feed_record(2, "A", 1, None),
            make_feed_record(1, "A", 1, 7.0),
            make_feed_record(3, "A", 400, 8.0),
        ],
        api_responses=[
            make_response(1, "earnings", "A", [{"date": "2024-01-01", "epsActual": 2}])
        ],
    )
    store.adopt(source, [SYMBOLS, DAILY_PRICES, EARNINGS_CALENDAR])
    for predicate in ("true", "true", "false"):
        load.upsert_prices(store, source.read(PRICE_FEED).filter(predicate))
        load.upsert_reports(store, source.read(API_RESPONSES).filter(predicate))
        assert collect_column(store.read(DAILY_PRICES), "close") == [100.0, None, 8.0]
        assert collect_rows(
            store.read(EARNINGS_CALENDAR), "eps_actual", "eps_estimated"
        ) == [(1.1, 1.0), (2.0, None)]


@pytest.mark.parametrize(
    "query", [loading.reload_earnings_calendar, streams.stream_load_earnings]
)
def test_duplicate_json_keys_do_not_drop_records_in_default_session(
    spark, folder, query
):
    body = '[{"date": "2024-01-01", "epsActual": 1, "epsActual": 2}, {"date": "2024-04-01", "epsActual": 3}]'
    source = folder(
        symbols=[symbol("A")], api_responses=[make_response(1, "earnings", "A", body)]
    )
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert collect_rows(query(default_session, source.root), "eps_actual") == [
        (2.0,),
        (3.0,),
    ]
