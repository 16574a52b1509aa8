"""Tests for calibration, drift and the prediction log against hand-computed values and Python references."""

from __future__ import annotations

import numpy as np
import pytest

from gapline.evaluation.calibration import calibrate_on_validation
from gapline.evaluation.drift import compute_quarterly_drift
from gapline.features import events as event_features
from gapline.ml.bundle import ModelBundle
from gapline.operators.reshape import create_small_dataframe
from gapline.plans.tracking import PREDICTION_LOG, track_arrivals
from gapline.plans.train import fit_linear_bundle, split_events
from gapline.plans.training_table import TRAINING_EVENTS
from gapline.queries.models import track_new_events
from gapline.schemas import API_RESPONSES, PRICE_FEED, STORED_TABLES
from tests.support import (
    bar,
    collect_column,
    day,
    make_feed_record,
    make_report,
    collect_rounded_rows,
    collect_rows,
)

SCORED_SCHEMA = "date date, split string, direction int, prob_up double"


def test_calibration_is_fitted_on_validation_events_only(spark):
    cases = [
        ("bt", 0, 0.2),
        ("bt", 1, 0.4),
        ("bt", 0, 0.6),
        ("bt", 1, 0.8),
        ("fw", 0, 0.7),
        ("fw", 1, 0.1),
    ]
    calibrated_df = calibrate_on_validation(
        create_small_dataframe(
            spark, [(day(n), *case) for n, case in enumerate(cases)], SCORED_SCHEMA
        )
    )
    assert collect_column(calibrated_df, "calibrated_prob") == pytest.approx(
        [0, 0.5, 0.5, 1, 0.75, 0]
    )
    scores = collect_rounded_rows(
        calibrated_df.select("split", "raw_brier", "calibrated_brier").distinct()
    )
    assert scores == [("bt", 0.2, 0.125), ("fw", 0.65, 0.78125)]


def test_calibration_matches_isotonic_regression_with_ties_and_multiple_partitions(
    spark,
):
    rng = np.random.default_rng(0)
    probabilities = rng.integers(0, 60, 3000) / 60
    directions = (rng.random(3000) < probabilities**2).astype(int)
    scored_df = create_small_dataframe(
        spark,
        [
            (None, "bt", *case)
            for case in zip(directions.tolist(), probabilities.tolist())
        ],
        SCORED_SCHEMA,
    )
    unique_probs = np.unique(probabilities)

    def compute_positive_rate(low, high):
        return directions[(low <= probabilities) & (probabilities <= high)].mean()

    positive_rates = np.array(
        [
            [compute_positive_rate(min(low, high), high) for high in unique_probs]
            for low in unique_probs
        ]
    )
    expected = [
        positive_rates[: n + 1, n:].min(axis=1).max() for n in range(len(unique_probs))
    ]
    calibrated_df = (
        calibrate_on_validation(scored_df.repartition(7))
        .select("prob_up", "calibrated_prob")
        .distinct()
    )
    assert collect_column(
        calibrated_df, "calibrated_prob", by="prob_up"
    ) == pytest.approx(expected)


def test_drift_flags_distribution_shift_but_not_rounding_noise_or_missing_values(spark):
    rows = [(day(0), "train", float(n), 0.3, None) for n in range(20)]
    rows += [
        (day(100), "bt" if n % 2 else "fw", n + 15.0, 0.1 + 0.2, 1.0) for n in range(20)
    ]
    rows += [(day(200), "fw", 2e12, None, None), (day(201), "fw", 4.0, None, None)]
    events = create_small_dataframe(
        spark, rows, "date date, split string, moved double, noisy double, new double"
    )
    drift_df = compute_quarterly_drift(events, ["moved", "noisy", "new"])
    assert collect_rounded_rows(drift_df) == [
        ("moved", day(91), 20, 0, 20, 0, 0.75, True),
        ("moved", day(182), 1, 0.5, 20, 0, 0.75, False),
        ("new", day(91), 20, 0, 0, 1, None, False),
        ("new", day(182), 0, 1, 0, 1, None, False),
        ("noisy", day(91), 20, 0, 20, 0, 0, False),
        ("noisy", day(182), 0, 1, 20, 0, None, False),
    ]
    assert (
        compute_quarterly_drift(events.where("split = 'train'"), ["moved"]).dtypes
        == drift_df.dtypes
    )


def test_prediction_is_logged_once_and_settled_when_target_is_available(
    rough, folder, store, tmp_path
):
    model_dir = str(tmp_path / "models")
    fit_linear_bundle(split_events(rough)).save(rough.spark, model_dir)
    report_days = {"OLD": 1, "UP": 2, "DOWN": 3, "WAITING": 2}
    source = folder(
        daily_prices=[
            bar(symbol, offset) for symbol in report_days for offset in (0, 1)
        ],
        earnings_calendar=[
            make_report(symbol, offset) for symbol, offset in report_days.items()
        ],
    )
    store.adopt(source, STORED_TABLES)

    def track_batch(*records):
        landing = folder(
            price_feed=[
                make_feed_record(feed_id, *record)
                for feed_id, record in enumerate(records)
            ]
        )
        return track_arrivals(
            store, landing.read(PRICE_FEED), landing.read(API_RESPONSES), model_dir
        )

    feed_records = [
        ("OLD", 2),
        ("UP", 2),
        ("UP", 3, 110.0),
        ("DOWN", 3),
        ("DOWN", 4, 80.0),
        ("WAITING", 2),
    ]
    first_run_df = track_batch(*feed_records)
    assert collect_rounded_rows(
        first_run_df, "symbol", "status", "target_gap_1", "n_settled"
    ) == [
        ("DOWN", "settled", -0.2, 2),
        ("UP", "settled", 0.1, 1),
        ("WAITING", "pending", None, 1),
    ]
    scored_df = ModelBundle.load(rough.spark, model_dir).score(
        store.read(TRAINING_EVENTS).where("symbol <> 'OLD'")
    )
    logged_rows = collect_rows(first_run_df, *PREDICTION_LOG.columns)
    log_parts = store.parts(PREDICTION_LOG)
    assert logged_rows == collect_rows(scored_df, *PREDICTION_LOG.columns)

    second_run_df = track_batch(
        *feed_records, ("WAITING", 1, 50.0), ("WAITING", 3, 51.0)
    )
    assert (
        collect_rows(second_run_df, *PREDICTION_LOG.columns) == logged_rows
        and store.parts(PREDICTION_LOG) == log_parts
    )
    tracking_pdf = second_run_df.toPandas()
    assert tracking_pdf.is_hit.equals(
        (tracking_pdf.prob_up >= 0.5) == (tracking_pdf.target_gap_1 > 0)
    )
    for row in tracking_pdf.itertuples():
        cumulative_pdf = tracking_pdf[tracking_pdf.date <= row.date]
        expected_mae = (
            (cumulative_pdf.expected_ret - cumulative_pdf.target_gap_1).abs().mean()
        )
        assert (row.status, row.n_settled) == ("settled", len(cumulative_pdf))
        assert (row.running_acc, row.running_mae) == pytest.approx(
            (cumulative_pdf.is_hit.mean(), expected_mae)
        )


def test_training_and_tracking_share_stored_event_features(rough, monkeypatch):
    source_types = []
    original_panel = event_features.panel

    def spy_on_panel(source, config):
        source_types.append(type(source).__name__)
        return original_panel(source, config)

    monkeypatch.setattr(event_features, "panel", spy_on_panel)
    track_new_events(rough.spark, rough.root)
    assert source_types == ["ParquetFolder", "SymbolSubset"]
