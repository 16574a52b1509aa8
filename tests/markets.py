"""Synthetic market data with trading halts, thin trading, missing and invalid values, and one skewed symbol."""

from __future__ import annotations

import math
import random

from tests.support import (
    Record,
    bar,
    day,
    make_feed_record,
    moment,
    make_report,
    make_request,
)

_DAYS = 1300
_EDGE_CASE_VALUES = (None, None, None, math.nan, math.inf, -math.inf, 0.0, -3.0, 1e-8)


def generate_dirty_market_data() -> dict[str, list[Record]]:
    """Generate deterministic test records, keyed by table name."""
    rng = random.Random(7)

    def maybe_corrupt(value: float, error_rate: float = 0.06) -> float | None:
        return (
            rng.choice(_EDGE_CASE_VALUES)
            if rng.random() < error_rate
            else round(value, 2)
        )

    def generate_ohlcv(symbol: str, day_offset: int) -> Record:
        base_price = 40 + 10 * math.sin(day_offset / 50) + rng.gauss(0, 1)
        values = {
            name: maybe_corrupt(base_price + rng.gauss(0, 0.5))
            for name in ("open", "high", "low", "close")
        }
        values["volume"] = rng.choice(
            [None, 0, 500, 500, *(rng.randrange(10**6) for _ in range(12))]
        )
        if symbol == "BLANK" and 200 < day_offset < 750:
            values["close"] = None
        if symbol == "MUTE" and day_offset > 150:
            values["volume"] = None if day_offset < 900 else 500
        return values

    calendars = {
        "HOT": [n for n in range(_DAYS) if n % 7 < 5],
        "hot": [n for n in range(300, 700) if n % 7 < 5 and rng.random() < 0.9],
        "HALTED": [*range(200), *range(620, 680), *range(1150, _DAYS)],
        "THIN": list(range(0, _DAYS, 9)),
        "BLANK": list(range(100, 900)),
        "MUTE": list(range(0, _DAYS, 2)),
        "ÜNÏ": [640],
    }
    bars = [
        bar(symbol, n, **generate_ohlcv(symbol, n))
        for symbol, days in calendars.items()
        for n in days
    ]

    def sample_symbol_days(count: int) -> list[tuple[str, int]]:
        return [
            (symbol, n)
            for symbol in (*calendars, "UNLISTED")
            for n in rng.sample(range(-20, _DAYS + 20), count)
        ]

    def generate_financials(*names: str, error_rate: float) -> dict[str, float | None]:
        return {name: maybe_corrupt(rng.gauss(0.5, 1), error_rate) for name in names}

    report_columns = (
        "eps_actual",
        "eps_estimated",
        "revenue_actual",
        "revenue_estimated",
    )
    report_keys = dict.fromkeys(
        [*sample_symbol_days(60), ("ÜNÏ", 640), ("HALTED", 620), ("HALTED", 1150)]
    )
    reports = [
        make_report(*key, **generate_financials(*report_columns, error_rate=0.08))
        for key in report_keys
    ]

    feed_keys = [*sample_symbol_days(6), ("BLANK", 200), *[("HOT", 1297)] * 30]
    feed = [
        make_feed_record(
            feed_id,
            symbol,
            n,
            loaded_at=moment(rng.randrange(4)),
            **generate_ohlcv(symbol, n),
        )
        for feed_id, (symbol, n) in enumerate(feed_keys + list(report_keys)[::5])
    ]

    request_keys = [
        *sample_symbol_days(40),
        *list(report_keys)[::4],
        *[("HOT", 700)] * 200,
        (None, 5),
        ("HOT", None),
        ("HOT ", 700),
    ]
    request_keys += [("HALTED", n) for n in (616, 619, 621, 1146, 1150, 1151)]
    override_columns = ("eps_actual", "eps_est", "rev_actual", "rev_est")
    requests = [
        make_request(
            id_, *key, **generate_financials(*override_columns, error_rate=0.6)
        )
        for id_, key in enumerate(request_keys)
    ]

    audit_fields = {"loaded_at": moment()}
    return {
        "symbols": [
            {"symbol": symbol, "name": symbol.title(), "updated_at": moment()}
            for symbol in calendars
        ],
        "daily_prices": bars,
        "earnings_calendar": reports,
        "dcf": [
            {
                "symbol": s,
                "date": day(n),
                "dcf": maybe_corrupt(rng.gauss(45, 5), 0.3),
                **audit_fields,
            }
            for s, n in sample_symbol_days(40)
        ],
        "ratings": [
            {
                "symbol": s,
                "date": day(n),
                "rating": rng.choice([None, " ", "a ", "A", "B-"]),
                **audit_fields,
            }
            | {"price_to_book_score": rng.choice([None, 1, 3, 5])}
            for s, n in sample_symbol_days(30)
        ],
        "scores": [
            {
                "symbol": "HOT",
                "altman_z_score": 4.5e15,
                "market_cap": 3 * 10**12,
                **audit_fields,
            },
            {
                "symbol": "MUTE",
                "altman_z_score": 1.5,
                "market_cap": 10**9,
                "piotroski_score": 7,
                **audit_fields,
            },
            {
                "symbol": "hot",
                "altman_z_score": 1.75,
                "piotroski_score": 2,
                **audit_fields,
            },
            {"symbol": "THIN", "altman_z_score": math.nan, **audit_fields},
        ],
        "price_feed": [*feed, *feed[::3], feed[0] | {"feed_id": -1, "date": None}],
        "scoring_requests": [*requests, *requests[::10]],
    }
