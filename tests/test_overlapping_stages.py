"""Test that independent workflow stages run concurrently. All API responses are synthetic."""

from __future__ import annotations

import threading

import pytest

from gapline.features.names import FEATURES
from gapline.features.requests import SNAPSHOT_INPUTS, deduplicate_requests
from gapline.ingest import status
from gapline.ml.linear import LinearPredictor
from gapline.plans import predict, workflow
from gapline.plans.train import fit_linear_bundle, split_events
from gapline.schemas import DAILY_PRICES, SCORING_REQUESTS, SYMBOLS
from tests.support import assert_same_rows, make_response, collect_rows

TIMEOUT_SECONDS = 30


@pytest.fixture(scope="module")
def bundle(rough):
    return fit_linear_bundle(split_events(rough))


def test_histories_are_parsed_once_during_export_load_and_published_after(
    folder, store, monkeypatch
):
    parse_started = threading.Event()
    parsed_endpoints = []
    original_calls = status.calls

    def record_parse(responses_df, endpoint):
        parsed_endpoints.append(endpoint.name)
        parse_started.set()
        return original_calls(responses_df, endpoint)

    def wait_for_parse(*_):
        assert parse_started.wait(TIMEOUT_SECONDS) and store.version() == 0

    monkeypatch.setattr(status, "calls", record_parse)
    monkeypatch.setattr(workflow, "load_landed_exports", wait_for_parse)
    responses = [
        make_response(1, "listing", None, [{"symbol": "A"}]),
        make_response(2, "daily", "A", [{"date": "2024-01-02"}]),
    ]
    workflow.load_all(store, folder(api_responses=responses))
    assert (
        sorted(parsed_endpoints) == ["daily", "earnings"]
        and store.read(DAILY_PRICES).count() == 1
    )
    assert collect_rows(
        store.read(SYMBOLS), "symbol", "prices_loaded", "earnings_loaded"
    ) == [("A", True, False)]


def test_requests_are_prepared_during_training_and_model_inputs_are_pruned(
    rough, bundle, tmp_path, monkeypatch
):
    expected_df = predict.score_requests(
        deduplicate_requests(rough.read(SCORING_REQUESTS)), rough, bundle
    )
    prepare_started = threading.Event()
    model_inputs = []
    original_prepare = predict.featured_requests
    original_predict = LinearPredictor.predict

    def wait_and_save_bundle(source, model_folder, config):
        assert prepare_started.wait(TIMEOUT_SECONDS)
        bundle.save(rough.spark, model_folder)

    monkeypatch.setattr(workflow, "train_and_save", wait_and_save_bundle)
    monkeypatch.setattr(
        predict,
        "featured_requests",
        lambda *args: prepare_started.set() or original_prepare(*args),
    )
    monkeypatch.setattr(
        LinearPredictor,
        "predict",
        lambda *args: model_inputs.append(args[1]) or original_predict(*args),
    )
    predictions_df = workflow.run_workflow(
        rough, rough, str(tmp_path), start_at="train"
    )
    assert_same_rows(
        predictions_df.toArrow(), expected_df.select(predictions_df.columns).toArrow()
    )
    assert collect_rows(model_inputs[0].select("status").distinct()) == [("ok",)]
    assert set(model_inputs[0].columns) & set(FEATURES) <= set(SNAPSHOT_INPUTS)
