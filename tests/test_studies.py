"""Tests for the gap analysis queries, using small datasets with hand-computed results."""

from __future__ import annotations

import math

import pytest

from gapline.queries import analysis
from tests.support import bar, day, make_report, collect_rounded_rows


@pytest.fixture
def run(folder):
    """Run a query on (symbol, report day, actual EPS, previous close, next open) events with an EPS estimate of 1."""

    def run_query(query, events, **tables):
        bars = [
            record
            for symbol, report_day, _, pre_close, next_open in events
            for record in (
                bar(symbol, report_day - 1, pre_close),
                bar(symbol, report_day, 7.0),
                bar(symbol, report_day + 1, next_open),
            )
        ]
        source = folder(
            daily_prices=bars,
            earnings_calendar=[make_report(*event[:3]) for event in events],
            **tables,
        )
        return collect_rounded_rows(query(source.spark, source.root))

    return run_query


def test_meeting_estimate_is_not_a_beat_and_zero_close_gap_is_clipped(run):
    events = [
        ("MEET", 1, 1.0, 100, 100),
        ("MISS", 1, 0.5, 100, 10),
        ("BEAT", 1, 1.2, 100, 90),
        ("ZERO", 1, 9, 0, 3),
    ]
    invalid_events = [
        ("BOTH_ZERO", 1, 2, 0, 0),
        ("NO_OPEN", 1, 2, 100, None),
        ("NO_EPS", 1, math.nan, 100, 110),
    ]
    assert run(analysis.gap_by_surprise_sign, events + invalid_events) == [
        (0, 2, -0.25, 0.0),
        (1, 2, 0.2, 0.5),
    ]


def test_tied_surprises_share_a_decile(run):
    events = [
        ("A", 1, 0.5, 100, 90),
        ("B", 1, 1.1, 100, 100),
        ("C", 1, 1.1 + 1e-12, 100, 104),
    ]
    clipped_events = [
        ("D", 1, 3, 100, 110),
        ("E", 1, 4, 100, 111),
        ("F", 1, 50, 100, 139),
    ]
    assert run(analysis.gap_by_surprise_decile, events + clipped_events) == [
        (1, 1, -0.5, -0.5, -0.1, -0.1, 0.0),
        (2, 2, 0.1, 0.1, 0.02, 0.02, 0.5),
        (6, 3, 2.0, 2.0, 0.2, 0.11, 1.0),
    ]


def test_uses_latest_rating_strictly_before_report_date(run):
    rating_rows = [
        ("A", -900, " b+ "),
        ("A", 5, "C"),
        ("B", 3, "A"),
        ("B", 4, " "),
        ("C", 3, "A"),
        ("C", 4, None),
    ]
    ratings = [
        {"symbol": symbol, "date": day(offset), "rating": rating}
        for symbol, offset, rating in rating_rows
    ]
    events = [
        ("A", 5, 2, 100, 110),
        ("B", 5, 1, 100, 120),
        ("C", 5, 1, 100, 100),
        ("D", 5, 2, 100, 90),
    ]
    assert run(analysis.gap_by_rating, events, ratings=ratings) == [
        ("B+", 1, 1, 0.1, 1.0),
        ("UNRATED", 0, 2, 0.1, 0.5),
        ("UNRATED", 1, 1, -0.1, 0.0),
    ]


def test_top_gaps_are_unclipped_and_break_ties_by_symbol(run):
    tied_events = [(symbol, 90, 1, 100, 110) for symbol in "aBCDEFGHIJ"]
    other_events = [
        ("Z", 90, 1, 100, 400),
        ("NEXT", 91, 1, 100, 20),
        ("FLAT", 91, 1, 100, 100),
        ("ZERO", 91, 1, 0, 5),
    ]
    assert run(
        analysis.top_gaps_per_quarter,
        tied_events + other_events,
        symbols=[{"symbol": "Z", "name": "Zed"}],
    ) == [
        (day(0), "up", 1, "Z", "Zed", day(90), 3.0),
        *(
            (day(0), "up", rank, symbol, None, day(90), 0.1)
            for rank, symbol in enumerate("BCDEFGHIJ", start=2)
        ),
        (day(91), "down", 1, "NEXT", None, day(91), -0.8),
    ]


def test_excluded_report_does_not_break_beat_streak(run):
    events = [
        ("A", 10, 2, 100, 110),
        ("A", 20, 0, 100, None),
        ("A", 30, 2, 100, 110),
        ("A", 40, 1, 100, 90),
    ]
    events += [
        ("A", 50, 2, 100, 110),
        ("B", 10, 0.5, 100, 80),
        ("B", 20, 0.5 + 1e-7, 100, 100),
    ]
    assert run(analysis.symbol_gap_profile, events) == [
        ("A", 4, 0.75, 0.1, 2, 0.2),
        ("B", 2, 0.0, 0.1, 0, None),
    ]


def test_event_window_uses_bar_offsets_and_skips_invalid_closes(folder):
    closes = [1, 80, *[None] * 3, 100, 0, 300, *[math.nan] * 18, 50, 1]
    bars = [bar("A", 2 * position, close) for position, close in enumerate(closes)]
    source = folder(
        daily_prices=bars,
        earnings_calendar=[make_report("A", 12, 1.0), make_report("A", 14, 2.0)],
    )
    assert collect_rounded_rows(
        analysis.event_window_returns(source.spark, source.root)
    ) == [
        ("meet", -5, 1, -0.2, 0.0),
        ("meet", -1, 1, 0.0, 0.0),
        ("meet", 1, 1, 2.0, 1.0),
        ("meet", 20, 1, -0.5, 0.0),
    ]
