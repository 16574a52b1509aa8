"""Tests for incremental updates to the stored event feature table."""

from __future__ import annotations

import pytest

from gapline.features.events import build_event_features
from gapline.plans.training_table import (
    TRAINING_EVENTS,
    apply_arrivals,
    build_training_table,
)
from gapline.schemas import API_RESPONSES, DAILY_PRICES, PRICE_FEED, STORED_TABLES
from gapline.sources.store import Transaction
from tests.support import (
    assert_same_rows,
    bar,
    day,
    make_feed_record,
    make_report,
    make_response,
    collect_rounded_rows,
)


def apply(store, source):
    return apply_arrivals(store, source.read(PRICE_FEED), source.read(API_RESPONSES))


def test_incremental_update_matches_full_rebuild(sample, store):
    apply(store.adopt(sample, STORED_TABLES), sample)
    assert_same_rows(
        store.read(TRAINING_EVENTS).toArrow(),
        TRAINING_EVENTS.conform(build_event_features(store)).toArrow(),
    )


def test_each_change_type_is_reported_once_after_failed_write(
    folder, store, monkeypatch
):
    symbols = ("GONE", "LABELLED", "NEW", "QUIET", "ROUNDED", "WIDE")
    source = folder(
        symbols=[{"symbol": symbol} for symbol in symbols],
        daily_prices=[bar(symbol, offset) for symbol in symbols for offset in (0, 1)],
        earnings_calendar=[
            make_report(symbol, 2 if symbol == "NEW" else 1) for symbol in symbols
        ],
        api_responses=[make_response(1, "earnings", "GONE", [{"date": str(day(1))}])],
        price_feed=[
            make_feed_record(1, "LABELLED", 2, 110.0),
            make_feed_record(2, "NEW", 2),
            make_feed_record(3, "ROUNDED", 1, 100.00009),
            make_feed_record(4, "WIDE", 1, 100.00011),
        ],
    )
    build_training_table(store.adopt(source, STORED_TABLES))

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "replace", raise_disk_full)
        apply(store, source)
    assert store.read(DAILY_PRICES).count() == 12
    assert collect_rounded_rows(
        apply(store, source), "symbol", "action", "changed", "old_target", "new_target"
    ) == [
        ("GONE", "deleted", None, None, None),
        ("LABELLED", "updated", "target_gap_1", None, 0.1),
        ("NEW", "inserted", None, None, None),
        ("QUIET", "kept", None, None, None),
        ("ROUNDED", "kept", None, None, None),
        ("WIDE", "updated", "open,close", None, None),
    ]
    assert collect_rounded_rows(apply(store, source), "action") == [("kept",)] * 5
