"""Test that the preprocessing stages work with MLlib pipelines, tuning and persistence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector

from gapline.config import Config, PreprocessConfig, TuningConfig
from gapline.features.names import FEATURES, TARGET
from gapline.ml.linear import Ridge
from gapline.ml.stages import (
    INPUTS,
    MedianImputer,
    Winsorizer,
    preprocessing_stages,
    get_vector_feature_names,
)
from gapline.operators.reshape import create_small_dataframe
from gapline.plans.train import split_events
from gapline.plans.tuning import load_pipeline, tune_and_save
from tests.closed_forms import build_design_matrix, solve_ridge

FEATURE_NAMES = ["spread", "holes", "never"]
SCHEMA = "id int, spread double, holes int, never double"
NAN = math.nan


@pytest.fixture(scope="module")
def known(spark):
    values = zip(
        [0.0, 10.0, 20.0, 30.0, 1e12],
        [1, None, 2, 3, 100],
        [None, math.inf, NAN, -2e12, None],
    )
    return create_small_dataframe(
        spark, [(row_id, *row) for row_id, row in enumerate(values)], SCHEMA
    )


@pytest.fixture(scope="module")
def unseen(spark):
    return create_small_dataframe(
        spark, [(0, -5.0, None, 7.0), (1, None, 2, None), (2, 2e12, 50, None)], SCHEMA
    )


def collect_vectors(df, column=INPUTS):
    return [row[column].toArray().tolist() for row in df.orderBy("id").collect()]


def test_stages_winsorize_impute_and_flag_missing_using_training_statistics(
    known, unseen
):
    model = Pipeline(
        stages=preprocessing_stages(FEATURE_NAMES, PreprocessConfig(tail_share=0.25))
    ).fit(known)
    result_df = model.transform(unseen)
    assert model.stages[2].getOrDefault("bounds") == [
        [10, 30],
        [1.75, 27.25],
        [-math.inf, math.inf],
    ]
    assert get_vector_feature_names(result_df, INPUTS) == [
        "spread",
        "holes",
        "missing_holes",
        "missing_never",
    ]
    assert collect_vectors(result_df) == [
        [10, 2.5, 1, 1],
        [20, 2, 0, 1],
        [20, 27.25, 0, 1],
    ]


def test_pipeline_with_mllib_stages_supports_param_overrides_and_persistence(
    known, unseen, tmp_path
):
    scaler = StandardScaler(inputCol=INPUTS, outputCol="scaled")
    stages = [
        *preprocessing_stages(FEATURE_NAMES[:2]),
        scaler,
        Ridge(featuresCol="scaled", labelCol="id", penalty=3),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "unfitted"))
    pipeline = Pipeline.load(str(tmp_path / "unfitted"))
    _, remover, winsorizer, imputer, _, ridge = pipeline.getStages()
    model = pipeline.fit(
        known,
        {
            remover.maxMagnitude: 50.0,
            winsorizer.tailShare: 0.0,
            imputer.addIndicators: False,
        },
    )
    model.save(str(tmp_path / "fitted"))
    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    assert (
        ridge.getOrDefault("penalty") == 3
        and loaded_model.stages[2].getOrDefault("tailShare") == 0
    )
    assert collect_vectors(loaded_model.transform(unseen)) == [[0, 2], [15, 2], [15, 3]]
    assert (
        loaded_model.transform(unseen).select("prediction").collect()
        == model.transform(unseen)[["prediction"]].collect()
    )


def test_stages_handle_unnamed_vector_approx_quantiles_and_invalid_tail_share(spark):
    df = create_small_dataframe(
        spark, enumerate([[1.0], [NAN], [5.0], [6.0]]), "id int, v array<double>"
    )
    df = df.withColumn("v", array_to_vector("v"))
    imputed_df = (
        MedianImputer(inputCol="v", outputCol="filled", exact=False)
        .fit(df)
        .transform(df)
    )
    assert get_vector_feature_names(imputed_df, "filled") == ["v_0", "missing_v_0"]
    assert collect_vectors(imputed_df, "filled") == [[1, 0], [5, 1], [5, 0], [6, 0]]
    with pytest.raises(ValueError, match="between 0 and 0.5"):
        Winsorizer(inputCol="v", tailShare=0.7).fit(df)


def test_tuning_candidates_match_closed_form_and_best_model_is_saved(
    large_sample, tmp_path
):
    events_df = split_events(large_sample)
    report = tune_and_save(
        events_df, str(tmp_path), Config(tuning=TuningConfig((0, 5), (1, 1000)))
    ).toPandas()
    events_pdf = events_df.orderBy("symbol", "date").toPandas()
    is_train, raw = events_pdf.split == "train", events_pdf[list(FEATURES)].astype(
        float
    )
    raw = raw.where(raw.abs() <= 1e12)
    assert len(report) == 12
    for (clamp_pct, alpha), candidate in report.sort_values("split").groupby(
        ["clamp_pct", "alpha"]
    ):
        x = build_design_matrix(events_pdf, is_train, tail_share=clamp_pct / 100)
        predicted = x @ solve_ridge(
            x[is_train], events_pdf[TARGET][is_train], np.ones(is_train.sum()), alpha
        )
        errors = (predicted - events_pdf[TARGET]).abs().groupby(events_pdf.split)
        clamped = raw.clip(
            *(
                raw[is_train].quantile(percentile / 100)
                for percentile in (clamp_pct, 100 - clamp_pct)
            ),
            axis=1,
        )
        is_clamped = (clamped - raw).abs() > 1e-9 * raw.abs().clip(lower=1)
        np.testing.assert_allclose(candidate.mae, errors.mean(), atol=1e-7)
        assert (
            candidate.n_clamped.tolist()
            == is_clamped.sum(axis=1).groupby(events_pdf.split).sum().tolist()
        )
        assert candidate.n_events.tolist() == errors.size().tolist() and set(
            candidate.n_inputs
        ) == {x.shape[1] - 1}
        if candidate.is_best.any():
            scored_df = (
                load_pipeline(events_df.sparkSession, str(tmp_path))
                .transform(events_df)
                .orderBy("symbol", "date")
            )
            np.testing.assert_allclose(
                scored_df.select("expected_ret").toPandas().expected_ret,
                predicted,
                atol=1e-6,
            )
    best = report[report.is_best]
    assert (
        len(best) == 3
        and best.query("split == 'bt'").mae.item()
        == report.query("split == 'bt'").mae.min()
    )
    np.testing.assert_allclose(best.loaded_mae, best.mae, rtol=0, atol=1e-12)
    assert report.loaded_mae.notna().equals(report.is_best)
