"""Tests for training, model persistence, prediction and the end-to-end workflow, via the Python API and the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gapline import cli
from gapline.config import Config, FeatureConfig, PreprocessConfig
from gapline.evaluation.strategy import sweep_thresholds
from gapline.features.names import DATED_FEATURES, FEATURES, TARGET
from gapline.features.requests import SNAPSHOT_INPUTS
from gapline.ml.bundle import ModelBundle
from gapline.ml.split import TooFewDatesError, only
from gapline.plans.predict import predict
from gapline.plans.train import fit_linear_bundle, split_events, train_and_save
from gapline.plans.workflow import run_workflow
from gapline.queries import evaluation, models, requests
from gapline.queries.sql import build_statement
from gapline.schemas import (
    DAILY_PRICES,
    EARNINGS_CALENDAR,
    SCORING_REQUESTS,
    STORED_TABLES,
    SYMBOLS,
    Table,
)
from gapline.sources.tables import OverlaySource
from tests.support import (
    assert_same_rows,
    auc,
    connect_duckdb,
    make_response,
    collect_rows,
)


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def run(sample, model_folder):
    return train_and_save(sample, model_folder)


def test_training_saves_models_with_best_validation_metrics(sample, run, model_folder):
    metrics = run.metrics.toPandas()
    validation = metrics.query("split == 'bt'")
    classifier = validation.loc[validation.auc.idxmax()]
    regressor = validation.loc[validation.mae.idxmin()]
    assert len(metrics) == 18
    assert metrics[metrics.is_best].groupby(["task", "model"]).size().to_dict() == {
        ("cls", classifier.model): 3,
        ("reg", regressor.model): 3,
    }
    assert metrics.dropna(subset="best_threshold").index.tolist() == [classifier.name]
    assert run.correlations.count() == 66

    manifest = json.loads(next(Path(model_folder).glob("manifest-*.json")).read_text())
    assert (
        manifest["target_key"],
        manifest["target_col"],
        manifest["feature_cols"],
    ) == ("gap_1", TARGET, [*FEATURES])
    assert (manifest["best_cls_name"], manifest["best_reg_name"]) == (
        classifier.model,
        regressor.model,
    )

    scored_df = ModelBundle.load(sample.spark, model_folder).score(
        only(split_events(sample), "bt")
    )
    scored_pdf = scored_df.toPandas()
    best_row = sweep_thresholds(scored_df).where("is_best").first()
    assert classifier.auc == pytest.approx(
        auc(scored_pdf.direction, scored_pdf.prob_up)
    )
    assert regressor.mae == pytest.approx(
        (scored_pdf.expected_ret - scored_pdf[TARGET]).abs().mean()
    )
    assert (classifier.best_threshold, classifier.sharpe) == pytest.approx(
        (best_row.threshold, best_row.sharpe)
    )


def test_predict_applies_saved_models_to_request_features(rough, run, model_folder):
    requests_df = rough.read(SCORING_REQUESTS)
    output_columns = ("request_id", "prob_up", "expected_ret")
    predictions_df = predict(requests_df, rough, model_folder).cache()
    expected_df = run.bundle.score(requests.request_features(rough.spark, rough.root))
    assert_same_rows(
        predictions_df.where("status = 'ok'").select(*output_columns).toArrow(),
        expected_df.select(*output_columns).toArrow(),
    )
    assert collect_rows(predictions_df, "request_id") == collect_rows(
        requests_df.select("request_id").distinct()
    )
    assert collect_rows(
        predictions_df.where("status != 'ok'")
        .select("status", *output_columns[1:], "prob_down")
        .distinct()
    ) == [
        ("no_prices", None, None, None),
        ("out_of_tolerance", None, None, None),
    ]
    assert predictions_df.where("prob_down != 1 - prob_up").isEmpty()
    assert set(SNAPSHOT_INPUTS) < set(predictions_df.columns)


def test_save_load_round_trip_preserves_predictions(sample):
    result = models.model_bundle_roundtrip(sample.spark, sample.root).toPandas()
    assert result.notna().all(axis=None)
    assert set(zip(result.target_col, result.n_features)) == {(TARGET, 66)}
    assert result.prob_up.equals(result.loaded_prob_up)
    assert result.expected_ret.equals(result.loaded_expected_ret)


def test_save_overwrites_existing_bundle_and_config(rough, run, tmp_path):
    config = Config(
        FeatureConfig(surprise_clip=0.1),
        preprocess=PreprocessConfig(use_snapshots=False),
    )
    with pytest.raises(FileNotFoundError):
        ModelBundle.load(rough.spark, str(tmp_path))
    run.bundle.save(rough.spark, str(tmp_path))
    fit_linear_bundle(split_events(rough, config), config).save(
        rough.spark, str(tmp_path)
    )

    assert ModelBundle.load(rough.spark, str(tmp_path)).preprocessing.features == [
        *DATED_FEATURES
    ]
    predictions_df = predict(rough.read(SCORING_REQUESTS), rough, str(tmp_path))
    assert predictions_df.agg(F.max("eps_surprise_pct")).first()[0] == 0.1


def test_fit_is_independent_of_future_events_and_column_order(sample):
    events_df = split_events(sample)
    is_after_train = (
        F.col("report_date") > only(events_df, "train").agg(F.max("date")).first()[0]
    )
    perturbed_df = sample.read(EARNINGS_CALENDAR).withColumn(
        "eps_actual", F.col("eps_actual") - 9 * is_after_train.cast("int")
    )
    perturbed_bundle = fit_linear_bundle(
        split_events(OverlaySource(sample, {EARNINGS_CALENDAR: perturbed_df}))
    )
    columns = ("symbol", "date", "prob_up", "expected_ret")
    assert_same_rows(
        perturbed_bundle.score(events_df.select(*reversed(events_df.columns)))
        .select(*columns)
        .toArrow(),
        fit_linear_bundle(events_df).score(events_df).select(*columns).toArrow(),
    )


def test_larger_eps_surprise_increases_predicted_gap(sample):
    grid = requests.what_if_surprise_grid(sample.spark, sample.root).toPandas()
    latest_events = (
        split_events(sample).toPandas().sort_values("date").groupby("symbol").tail(1)
    )
    joined = grid.merge(
        latest_events[["symbol", "date", "eps_est", "rev_est"]], on=["symbol", "date"]
    )
    assert len(grid.dropna()) == len(joined) == 15 * len(latest_events)
    np.testing.assert_allclose(
        joined.eps, joined.eps_est + joined.eps_est.abs() * joined.eps_step / 100
    )
    np.testing.assert_allclose(
        joined.rev, joined.rev_est + joined.rev_est.abs() * joined.rev_step / 100
    )
    mean_by_step = grid.groupby("eps_step")[["prob_up", "expected_ret"]].mean()
    assert (mean_by_step.loc[20] > mean_by_step.loc[-20]).all()


def test_forward_check_reuses_validation_threshold(sample):
    result = (
        evaluation.forward_strategy_check(sample.spark, sample.root)
        .orderBy("split", "threshold_pct")
        .toPandas()
    )
    validation = result.query("split == 'bt'")
    assert len(result) == 8
    assert (
        result[result.is_chosen].threshold_pct.tolist()
        == [validation.threshold_pct[validation.sharpe.idxmax()]] * 2
    )
    assert result.groupby("split").n_long.is_monotonic_decreasing.all()


def test_rebuild_scores_against_reloaded_rather_than_stored_prices(sample):
    with connect_duckdb(sample.root) as conn:
        for table, query_name in (
            ("symbols", "load_symbols"),
            ("daily_prices", "reload_daily_prices"),
        ):
            conn.execute(f"CREATE TABLE new_{table} AS {build_statement(query_name)}")
            conn.execute(f"CREATE OR REPLACE VIEW {table} AS FROM new_{table}")
        expected = (
            conn.sql(build_statement("resolve_request_dates"))
            .filter("mode = 'on_or_before'")
            .to_arrow_table()
        )

    predictions = requests.rebuild_train_and_predict(
        sample.spark, sample.root
    ).toArrow()
    resolution_columns = ["request_id", "symbol", "effective_date", "status"]
    assert_same_rows(
        predictions.select(resolution_columns), expected.select(resolution_columns)
    )
    assert all(
        (row["prob_up"] is not None) == (row["status"] == "ok")
        for row in predictions.to_pylist()
    )


def test_workflow_with_too_few_dates_fails_after_loading_and_saves_no_model(
    folder, store, tmp_path
):
    responses = [
        make_response(1, "listing", None, [{"symbol": "A"}]),
        make_response(2, "daily", "A", [{"date": "2024-01-02"}]),
    ]
    with pytest.raises(TooFewDatesError):
        run_workflow(store, folder(api_responses=responses), str(tmp_path / "models"))
    assert store.read(DAILY_PRICES).count() == 1
    assert collect_rows(
        store.read(SYMBOLS), "symbol", "prices_loaded", "earnings_loaded"
    ) == [("A", True, False)]
    assert not (tmp_path / "models").exists()


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_workflow_command_resumes_from_saved_models(
    spark, sample, store, command, tmp_path
):
    config_path = tmp_path / "config.json"
    config_path.write_text(json.dumps({"requests": {"tolerance_days": 0}}))
    path_args = (
        "--landing",
        sample.root,
        "--store",
        store.root,
        "--models",
        tmp_path / "models",
    )
    command(
        "workflow", *path_args, "--config", config_path, "--output", tmp_path / "first"
    )
    version_before_resume = store.version()
    command(
        "workflow", *path_args, "--start-at", "predict", "--output", tmp_path / "second"
    )

    initial_df, resumed_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("first", "second")
    )
    assert store.version() == version_before_resume
    assert all(store.parts(table) for table in STORED_TABLES)
    assert collect_rows(
        initial_df.dropna(subset="prob_up").select("status", "date_gap_days").distinct()
    ) == [("ok", 0)]
    assert_same_rows(initial_df.toArrow(), resumed_df.toArrow())


def test_published_extracts_are_sorted_within_each_file(
    rough, store, command, tmp_path
):
    command("import-folder", "--data", rough.root, "--store", store.root)
    command(
        "publish-extracts", "--store", store.root, "--target", tmp_path / "extracts"
    )
    files = list((tmp_path / "extracts" / "dcf_extract").rglob("*.parquet"))
    assert files
    for keys in (pq.read_table(file, columns=["symbol", "dcf_date"]) for file in files):
        assert keys == keys.sort_by(
            [("symbol", "ascending"), ("dcf_date", "ascending")]
        )


def test_query_command_prints_result(sample, command, capsys):
    command("query", "gap_by_surprise_sign", "--data", sample.root)
    assert "mean_gap" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        command("query", "no_such_query", "--data", sample.root)


def test_load_csv_command_accepts_ddl_schema_string(spark, store, command, tmp_path):
    (tmp_path / "notes.csv").write_text('amount,note\n1.255,"two\nlines"\n')
    schema_ddl = "amount DECIMAL(9, 2), note string"
    command(
        "load-csv",
        "--files",
        tmp_path / "notes.csv",
        "--columns",
        schema_ddl,
        "--store",
        store.root,
        "--table",
        "n",
    )
    notes_df = store.read(
        Table(
            "n",
            ("record_no",),
            {"amount": "decimal(9,2)", "note": "string", "n_lines": "bigint"},
        )
    )
    assert [(str(amount), *rest) for amount, *rest in notes_df.collect()] == [
        ("1.26", "two\nlines", 2)
    ]


def test_monitoring_commands_read_bucketed_tables(
    spark, rough, store, command, tmp_path
):
    fit_linear_bundle(split_events(rough)).save(spark, str(tmp_path / "models"))
    command("bucket", "--store", store.adopt(rough, STORED_TABLES).root, "--buckets", 3)
    bucketed_args = ("--store", store.root, "--bucketed")
    command("drift", *bucketed_args, "--output", tmp_path / "drift")
    command(
        "calibrate",
        *bucketed_args,
        "--models",
        tmp_path / "models",
        "--output",
        tmp_path / "p",
    )
    assert (
        spark.read.parquet(str(tmp_path / "drift")).select("feature").distinct().count()
        == 66
    )
    validation = (
        spark.read.parquet(str(tmp_path / "p")).where("split = 'bt'").toPandas()
    )
    assert validation.calibrated_prob.mean() == pytest.approx(
        validation.direction.mean()
    )
