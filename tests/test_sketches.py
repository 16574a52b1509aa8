"""Test that the approximate queries stay within their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gapline.analysis.price_audits import summarize_feed_coverage
from gapline.features.names import FEATURES, TARGET
from gapline.ml.split import only
from gapline.plans.train import split_events
from gapline.queries.analysis import approx_feed_coverage, approx_gap_quantiles
from gapline.queries.sql import build_statement
from gapline.queries.training_data import approx_feature_auc, approx_winsor_bounds
from gapline.schemas import PRICE_FEED
from tests.support import auc, connect_duckdb, collect_rows

RANK_ERROR = 0.001


def exact(source, sql):
    with connect_duckdb(source.root) as connection:
        return connection.sql(sql).df()


def assert_near_quantile(estimate, values, level):
    sorted_values, n = np.sort(values), len(values)
    rank_bounds = np.clip(
        [math.floor((level - RANK_ERROR) * n), math.ceil((level + RANK_ERROR) * n) + 1],
        1,
        n,
    )
    assert (
        sorted_values[rank_bounds[0] - 1]
        <= estimate
        <= sorted_values[rank_bounds[1] - 1]
    )


@pytest.fixture(params=["rough", "large_sample"])
def market(request):
    return request.getfixturevalue(request.param)


def get_train_values_by_feature(source):
    train_pdf = only(split_events(source), "train").toPandas()
    return train_pdf.melt(TARGET, FEATURES, var_name="feature").groupby("feature")


def test_approx_winsor_bounds_are_within_rank_error(market):
    values_by_feature = get_train_values_by_feature(market)
    estimates = approx_winsor_bounds(market.spark, market.root).collect()
    assert len(estimates) == 66
    for row in estimates:
        valid_values = (
            values_by_feature.get_group(row.feature).query("abs(value) <= 1e12").value
        )
        assert row.n_present == len(valid_values)
        if valid_values.empty:
            assert row.lo is row.median is row.hi is None
        else:
            for estimate, level in ((row.lo, 0.01), (row.median, 0.5), (row.hi, 0.99)):
                assert_near_quantile(estimate, valid_values, level)


def test_approx_feature_auc_is_within_tolerance(market):
    values_by_feature = get_train_values_by_feature(market)
    estimates = approx_feature_auc(market.spark, market.root).collect()
    assert len(estimates) == 66
    for row in estimates:
        non_null_pdf = values_by_feature.get_group(row.feature).dropna()
        is_positive = non_null_pdf.target_gap_1 > 0
        assert (row.n_positive, row.n_negative) == (
            is_positive.sum(),
            (~is_positive).sum(),
        )
        expected = (
            pytest.approx(auc(is_positive, non_null_pdf.value), abs=0.005)
            if is_positive.nunique() == 2
            else None
        )
        assert row.approx_auc == expected


def test_approx_gap_quantiles_are_within_rank_error(market):
    bars_pdf = exact(market, build_statement("numbered_bars")).query(
        "pre_close > 0 and next_open > 0"
    )
    daily_pdf = bars_pdf.merge(exact(market, build_statement("reports")), how="left")
    gaps = (daily_pdf.next_open / daily_pdf.pre_close - 1).groupby(
        [daily_pdf.date.dt.year, daily_pdf.eps.notna()]
    )
    estimates = approx_gap_quantiles(market.spark, market.root).collect()
    assert {
        (row.bar_year, row.is_earnings_day): row.n_bars for row in estimates
    } == gaps.size().to_dict()
    for row in estimates:
        for percentile in (1, 25, 50, 75, 99):
            group = gaps.get_group((row.bar_year, row.is_earnings_day))
            assert_near_quantile(row[f"p{percentile:02d}"], group, percentile / 100)


def test_approx_feed_coverage_is_within_tolerance(large_sample):
    exact_counts_pdf = exact(
        large_sample,
        """SELECT period, count(*) AS n_rows, count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, date)) AS bars
           FROM (SELECT *, unnest([strftime(loaded_at, '%Y-%m'), 'all']) AS period FROM price_feed)
           WHERE date IS NOT NULL GROUP BY period ORDER BY period""",
    )
    assert collect_rows(
        approx_feed_coverage(large_sample.spark, large_sample.root)
    ) == [
        (
            period,
            n_rows,
            pytest.approx(n_symbols, rel=0.03),
            pytest.approx(n_bars, rel=0.03),
        )
        for period, n_rows, n_symbols, n_bars in exact_counts_pdf.itertuples(
            index=False
        )
    ]


def test_feed_coverage_ignores_duplicates_and_handles_empty_feed(large_sample):
    feed_df = large_sample.read(PRICE_FEED)
    columns = ("period", "approx_symbols", "approx_bars")
    duplicated_df = feed_df.union(feed_df).repartition(5)
    assert collect_rows(
        summarize_feed_coverage(duplicated_df), *columns
    ) == collect_rows(summarize_feed_coverage(feed_df), *columns)
    assert collect_rows(summarize_feed_coverage(feed_df.where("date IS NULL"))) == [
        ("all", 0, 0, 0)
    ]
