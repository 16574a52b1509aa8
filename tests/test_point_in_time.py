"""Test that the point-in-time research table excludes data published after each report's cutoff."""

from __future__ import annotations

from gapline.plans.point_in_time import publish_point_in_time_events
from tests.support import bar, day, make_report, collect_rows


def make_report_time(symbol, day_offset, session):
    return {"symbol": symbol, "report_date": day(day_offset), "session": session}


def test_report_session_determines_pre_and_post_release_bars(folder, store):
    cases = {
        "AMC": (5, " AMC "),
        "BMO": (5, "bmo"),
        "NOON": (5, "\tamc"),
        "CLOSED": (7, "bmo"),
        "FIRST": (0, "bmo"),
    }
    source = folder(
        daily_prices=[
            bar(symbol, n, 100.0 + n, open=200.0 + n)
            for symbol in (*cases, "UNTIMED")
            for n in (0, 5, 90)
        ],
        earnings_calendar=[make_report(symbol, n) for symbol, (n, _) in cases.items()]
        + [
            make_report("UNTIMED", 90),
            make_report("UNPRICED", 5),
            make_report("AMC", 90, eps=None),
        ],
        report_times=[make_report_time(symbol, *case) for symbol, case in cases.items()]
        + [make_report_time("UNTIMED", 5, "amc")],
    )
    events_df = publish_point_in_time_events(source, store)
    assert collect_rows(
        events_df, "symbol", "session", "pre_close", "next_open", "release_gap"
    ) == [
        ("AMC", "amc", 105, 290, 0.5),
        ("BMO", "bmo", 100, 205, 0.5),
        ("CLOSED", "bmo", 105, 290, 0.5),
        ("FIRST", "bmo", None, 200, None),
        ("NOON", "unknown", 100, 290, 0.5),
        ("UNPRICED", "unknown", None, None, None),
        ("UNTIMED", "unknown", 105, None, None),
    ]


def test_version_takes_effect_at_publication_day_close_and_preserves_nulls(
    folder, store
):
    versions = {-900: (1.0, 1), 5: (None, 2), 6: (3.0, 3)}
    source = folder(
        daily_prices=[
            bar(symbol, offset) for symbol in ("amc", "bmo") for offset in (4, 5, 6)
        ],
        earnings_calendar=[
            make_report("amc", 5),
            make_report("bmo", 5),
            make_report("unpriced", 5),
        ],
        report_times=[
            make_report_time(session, 5, session) for session in ("amc", "bmo")
        ],
        scores_history=[
            {
                "symbol": symbol,
                "published_on": day(offset),
                "altman_z_score": altman,
                "piotroski_score": piotroski,
            }
            for symbol in ("amc", "bmo", "unpriced")
            for offset, (altman, piotroski) in versions.items()
        ],
    )
    events_df = publish_point_in_time_events(source, store)
    assert collect_rows(
        events_df,
        "symbol",
        "scores_date",
        "altman_z_score",
        "piotroski_score",
        "ratios_date",
    ) == [
        ("amc", day(5), None, 2, None),
        ("bmo", day(-900), 1, 1, None),
        ("unpriced", None, None, None, None),
    ]
