"""Tests that queries on empty tables return no rows, return fixed zero-count rows, or raise a clear error."""

from __future__ import annotations

import pytest

from gapline.ml.split import TooFewDatesError
from gapline.queries import catalog, evaluation, models, training_data
from tests.support import make_folder

FIXED_ROW_COUNTS = {
    "approx_feed_coverage": 1,
    "extract_model_inputs": 60,
    "load_all_sources": 8,
    "load_summary": 6,
}

QUERIES_REQUIRING_SPLIT = {"what_if_surprise_grid"} | {
    name
    for name, query in catalog().items()
    if "predict" in name
    or query.__module__
    in (evaluation.__name__, models.__name__, training_data.__name__)
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return make_folder(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", sorted(catalog().keys() - QUERIES_REQUIRING_SPLIT))
def test_empty_input_returns_only_fixed_zero_count_rows(empty, name):
    rows = catalog()[name](empty.spark, empty.root).collect()
    assert [row.n_rows for row in rows] == [0] * FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "query", [training_data.split_summary, models.train_gap_models]
)
def test_splitting_empty_input_raises_too_few_dates(empty, query):
    with pytest.raises(TooFewDatesError):
        query(empty.spark, empty.root)
