"""Tests for features and targets against hand-computed values, and for invariants that prevent look-ahead bias."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gapline.analysis.feature_audits import find_leaked_features
from gapline.config import Config, FeatureConfig, RequestConfig
from gapline.features import inputs
from gapline.features.bars import recompute_affected_bar_features, with_bar_features
from gapline.features.events import build_earnings_events, build_event_features
from gapline.features.names import BAR_FEATURES, FEATURES, TARGET
from gapline.features.requests import (
    OVERRIDES,
    deduplicate_requests,
    featured_requests,
    resolve_dates,
)
from gapline.ingest.prices import get_latest_deliveries
from gapline.operators.versions import upsert
from gapline.schemas import (
    DAILY_PRICES,
    DCF,
    EARNINGS_CALENDAR,
    PRICE_FEED,
    RATINGS,
    SCORING_REQUESTS,
)
from gapline.sources.tables import OverlaySource
from tests.support import (
    assert_same_rows,
    bar,
    collect_column,
    day,
    moment,
    make_report,
    make_request,
    collect_rows,
)

KEY = ("symbol", "date")


@pytest.fixture
def bar_features(folder):
    return lambda bars: with_bar_features(
        inputs.bars(folder(daily_prices=bars).read(DAILY_PRICES))
    )


def test_feature_list_has_66_unique_names():
    assert len(set(FEATURES)) == len(FEATURES) == 66


def test_missing_close_is_forward_filled_for_returns_but_not_pre_close(bar_features):
    features_df = bar_features(
        [
            bar("A", offset, close)
            for offset, close in enumerate([10.0, math.nan, 12.0, 13.0])
        ]
    )
    assert collect_column(features_df, "ret_1d_pre") == [
        None,
        None,
        0.0,
        pytest.approx(0.2),
    ]
    assert collect_column(features_df, "pre_close") == [None, 10.0, None, 12.0]


def test_volatility_starts_on_each_symbols_twelfth_bar(bar_features):
    features_df = bar_features(
        [bar(symbol, offset) for symbol in "AB" for offset in range(12)]
    )
    assert collect_rows(
        features_df.dropna(subset="vol_21d_pre"), *KEY, "vol_21d_pre", "vol_z_21d_pre"
    ) == [
        ("A", day(11), 0.0, None),
        ("B", day(11), 0.0, None),
    ]


def test_volume_change_from_zero(bar_features):
    features_df = bar_features(
        [
            bar("A", offset, volume=volume)
            for offset, volume in enumerate([0, 0, 5, 10, 1])
        ]
    )
    assert collect_column(features_df, "vol_chg_1d_pre") == [None, None, None, 3.0, 1.0]


def test_true_range_ignores_null_components(bar_features):
    bars = [
        bar("A", 0, 10.0, high=11.0, low=9.0),
        bar("A", 1, None, high=15.0),
        bar("A", 2, None),
    ]
    assert collect_column(bar_features(bars), "true_range") == [2.0, 5.0, None]


def test_lag_features_skip_non_event_reports(folder):
    reports = [
        make_report(symbol, 10 * eps, float(eps))
        for symbol in "AB"
        for eps in range(1, 7)
    ]
    source = folder(
        daily_prices=[
            bar(symbol, offset, 50.0) for symbol in "AB" for offset in range(0, 70, 2)
        ],
        earnings_calendar=[
            *reports,
            make_report("B", 15, 99.0),
            make_report("B", 16, None),
        ],
    )
    events_df = build_earnings_events(source).where("symbol = 'B'")
    assert collect_rows(
        events_df, "date", "days_since_earn", "eps_ttm", "eps_yoy", "pe_pre"
    )[3:] == [
        (day(40), 10, None, None, None),
        (day(50), 10, 10.0, 2.0, 5.0),
        (day(60), 10, 14.0, 2.0, 50 / 14),
    ]


def test_pe_ratio_is_null_when_ttm_eps_sums_to_zero(folder):
    reports = [
        make_report("A", offset, eps)
        for offset, eps in enumerate([0.1, 0.2, -0.3, 0.0, 1.0])
    ]
    events_df = build_earnings_events(
        folder(
            daily_prices=[bar("A", offset) for offset in range(5)],
            earnings_calendar=reports,
        )
    )
    assert collect_rows(events_df, "date", "eps_ttm", "eps_ttm_pos", "pe_pre")[-1] == (
        day(4),
        0.0,
        0,
        None,
    )


def test_gap_target_skips_event_bar_and_respects_config(folder):
    bars = [bar("A", 0, 100.0, adj_close=50.0), bar("A", 1, 7.0), bar("A", 30, 103.0)]
    source = folder(
        daily_prices=bars, earnings_calendar=[make_report("A", 1), make_report("A", 30)]
    )
    assert collect_column(build_earnings_events(source), TARGET) == [
        pytest.approx(0.03),
        None,
    ]
    adj_close_config = FeatureConfig(close_column="adj_close", target_clip=0.75)
    assert collect_column(build_earnings_events(source, adj_close_config), TARGET) == [
        0.75,
        None,
    ]


def test_features_do_not_depend_on_future_data_or_other_symbols(rough):
    events_df = (
        build_event_features(rough).where("symbol = 'HOT'").select(*KEY, *FEATURES)
    )
    cutoff = collect_column(events_df, "date")[20]
    is_cutoff_date = F.col("date") == cutoff
    masked_columns = {
        name: F.when(~is_cutoff_date, F.col(name))
        for name in ("open", "high", "low", "close", "volume")
    }
    point_in_time_tables = {
        DAILY_PRICES: rough.read(DAILY_PRICES)
        .where(F.col("date") <= cutoff)
        .withColumns(masked_columns),
        EARNINGS_CALENDAR: rough.read(EARNINGS_CALENDAR).where(
            F.col("report_date") <= cutoff
        ),
        **{
            table: rough.read(table).where(F.col("date") < cutoff)
            for table in (DCF, RATINGS)
        },
    }
    single_symbol_source = OverlaySource(
        rough,
        {
            table: df.where("symbol = 'HOT'")
            for table, df in point_in_time_tables.items()
        },
    )
    point_in_time_df = build_event_features(single_symbol_source).select(
        *KEY, *FEATURES
    )
    assert_same_rows(
        point_in_time_df.toArrow(), events_df.where(F.col("date") <= cutoff).toArrow()
    )


def test_incremental_refresh_matches_full_recomputation(rough):
    stored_df = inputs.bars(rough.read(DAILY_PRICES))
    updates_df = inputs.bars(get_latest_deliveries(rough.read(PRICE_FEED)))
    columns = (
        *KEY,
        "pre_close",
        *(name for name in BAR_FEATURES if name != "vol_chg_1d_pre"),
    )
    refreshed_df = recompute_affected_bar_features(stored_df, updates_df).select(
        *columns
    )
    upserted_df = upsert(
        with_bar_features(stored_df).select(*columns), refreshed_df, KEY
    ).drop("action")
    assert_same_rows(
        upserted_df.toArrow(),
        with_bar_features(upsert(stored_df, updates_df, KEY))
        .select(*columns)
        .toArrow(),
    )
    assert refreshed_df.count() < stored_df.count()


def test_request_features_match_training_features_with_sufficient_lookback(rough):
    events_df = build_event_features(rough).select(*KEY, *FEATURES)
    null_overrides = (
        F.lit(None).cast("double").alias(f"override_{field}") for field in OVERRIDES
    )
    requests_df = events_df.select(
        "symbol", F.col("date").alias("requested_date"), *null_overrides
    )
    features_df = featured_requests(
        requests_df, rough, Config(requests=RequestConfig(lookback_days=5000))
    )
    assert_same_rows(features_df.select(*KEY, *FEATURES).toArrow(), events_df.toArrow())


def test_date_modes_and_tolerance(folder):
    request_records = [
        make_request(offset, "A", offset) for offset in (-2, 1, 6, 7, 18, 19)
    ]
    source = folder(
        daily_prices=[bar("A", 4), bar("A", 8)], scoring_requests=request_records
    )
    requests_df = deduplicate_requests(source.read(SCORING_REQUESTS))

    def resolve_with_mode(mode):
        rows = (
            resolve_dates(requests_df, source, RequestConfig(date_mode=mode))
            .orderBy("request_id")
            .collect()
        )
        return [
            row.effective_date if row.status == "ok" else row.status for row in rows
        ]

    assert resolve_with_mode("exact") == ["no_prices"] + ["date_not_found"] * 5
    assert resolve_with_mode("on_or_before") == [
        "no_prices",
        day(4),
        day(4),
        day(4),
        day(8),
        "out_of_tolerance",
    ]
    assert resolve_with_mode("nearest") == [
        "no_prices",
        day(4),
        day(4),
        day(8),
        day(8),
        "out_of_tolerance",
    ]
    with pytest.raises(ValueError, match="date mode"):
        RequestConfig(date_mode="soonish")


def test_scenarios_for_same_date_are_independent(folder):
    request_records = [
        make_request(1, "A", 9),
        make_request(2, "A", 9, eps_actual=3.0),
        make_request(3, "A", 9, eps_actual=0.0, eps_est=1.0),
    ]
    bars = [bar("A", offset) for offset in range(10)]
    source = folder(
        daily_prices=bars,
        earnings_calendar=[make_report("A", 2, 2.0)],
        scoring_requests=request_records,
    )
    features_df = featured_requests(
        deduplicate_requests(source.read(SCORING_REQUESTS)), source
    )
    assert collect_rows(
        features_df, "request_id", "days_since_earn", "eps_qoq", "eps_surprise_pct"
    ) == [
        (1, None, None, None),
        (2, 7, 0.5, None),
        (3, 7, -1.0, -1.0),
    ]


def test_leakage_audit_flags_only_late_inputs(folder):
    def make_company_tables(symbol, available_day_offset, loaded_at):
        base_record = {
            "symbol": symbol,
            "date": day(available_day_offset),
            "loaded_at": loaded_at,
        }
        prior_reports = [
            make_report(symbol, offset, updated_from_date=day(available_day_offset))
            for offset in range(1, 5)
        ]
        return {
            "daily_prices": [bar(symbol, offset) for offset in (*range(6), 8)],
            "earnings_calendar": [
                *prior_reports,
                make_report(symbol, 8, revenue_actual=None),
            ],
            "dcf": [base_record | {"dcf": 150.0}],
            "ratings": [base_record | {"price_to_book_score": 4}],
            "scores": [
                {"symbol": symbol, "altman_z_score": 2.0, "loaded_at": loaded_at}
            ],
        }

    late_tables = make_company_tables("LATE", 7, moment())
    timely_tables = make_company_tables("TIMELY", 5, moment(-365 * 24 * 60))
    audit_df = find_leaked_features(
        folder(
            **{
                table: late_tables[table] + timely_tables[table]
                for table in late_tables
            }
        )
    )
    last_events_df = audit_df.where(F.col("date") == day(8))
    assert collect_rows(
        last_events_df.where("cause != 'own_report'"),
        "symbol",
        "cause",
        "feature",
        "days_late",
    ) == [
        ("LATE", "dated_after_close", "dcf_to_preclose", 2),
        ("LATE", "dated_after_close", "price_to_book_score", 2),
        *(
            ("LATE", "revised_report", name, 2)
            for name in ("earnings_yield_pre", "eps_ttm", "eps_ttm_pos")
        ),
        *(("LATE", "revised_report", name, 2) for name in ("log_pe_pre", "pe_pre")),
        ("LATE", "undated_snapshot", "altman_z_score", 361),
    ]
    own_report_features = {
        name
        for (name,) in collect_rows(
            last_events_df.where("cause = 'own_report' AND symbol = 'TIMELY'"),
            "feature",
        )
    }
    assert own_report_features == {
        name for name in FEATURES if name.startswith("eps_") and "ttm" not in name
    }


def test_growth_rate_leakage_uses_revision_date_of_baseline_report(folder):
    reports = [
        make_report("A", 1, updated_from_date=day(197)),
        *(make_report("A", offset) for offset in range(2, 6)),
    ]
    bars = [bar("A", offset) for offset in range(6)]
    audit_df = find_leaked_features(
        folder(daily_prices=bars, earnings_calendar=reports)
    )
    assert collect_rows(
        audit_df.where("feature IN ('eps_qoq', 'eps_yoy')"),
        "date",
        "feature",
        "cause",
        "days_late",
    ) == [
        (day(2), "eps_qoq", "revised_report", 196),
        *((day(offset), "eps_qoq", "own_report", 1) for offset in (3, 4, 5)),
        (day(5), "eps_yoy", "revised_report", 193),
    ]


def test_thousands_of_requests_each_use_their_own_lookback_window(folder):
    bars = [
        bar("A", offset, 100.0 + offset, volume=offset + 1 if offset < 3 else None)
        for offset in range(2500)
    ]
    source = folder(
        daily_prices=bars,
        scoring_requests=[
            make_request(offset, "A", offset) for offset in range(100, 2500)
        ],
    )
    features_df = featured_requests(
        deduplicate_requests(source.read(SCORING_REQUESTS)), source
    )
    features_pdf = (
        features_df.select("request_id", "ret_63d_pre", "vol_chg_1d_pre")
        .toPandas()
        .sort_values("request_id")
    )
    assert features_pdf.ret_63d_pre.tolist() == pytest.approx(
        [63 / (36 + offset) for offset in range(100, 2500)]
    )
    # The last non-null volume is forward-filled only while it is within the request's lookback window.
    assert features_pdf.request_id[
        features_pdf.vol_chg_1d_pre.notna()
    ].tolist() == list(range(100, 453))
