"""Test the generic operators against plain Python and NumPy references, including skewed and null keys."""

from __future__ import annotations

import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gapline.operators.bloom import BloomFilter
from gapline.operators.correlation import pairwise_correlations
from gapline.operators.joins import select_distinct_keys, salted_join
from gapline.operators.keys import count_key_violations
from gapline.operators.ranks import cumulative_counts, exact_quantiles
from gapline.operators.reshape import create_small_dataframe
from gapline.operators.rolling import (
    TrailingStatistic,
    compute_trailing_stats_at,
    with_trailing_stats,
)
from gapline.operators.timeline import (
    asof_join,
    overlay_updates,
    with_run_lengths,
    same_day_join,
)
from gapline.operators.versions import flag_latest, get_latest_records, upsert
from tests.support import (
    collect_column,
    day,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)


@pytest.fixture
def series(spark):
    """Return a factory that builds a time series DataFrame from (symbol, day offset, value) tuples."""

    def make_series(observations, date="date", value="x"):
        records = [(symbol, day(offset), x) for symbol, offset, x in observations]
        return create_small_dataframe(
            spark, records, f"symbol string, {date} date, {value} int"
        )

    return make_series


def test_asof_join_takes_all_columns_from_latest_prior_row(series):
    left_df = series(
        [("A", 1, 0), ("A", 5, 0), ("A", 9, 0), ("A", 10, 0), ("B", 11, 0)]
    )
    right_dfs = {
        "rated": series([("A", 1, 10), ("A", 8, None), ("A", 10, 30)], "rated", "score")
    }
    assert collect_column(asof_join(left_df, right_dfs), "score") == [
        None,
        10,
        None,
        None,
        None,
    ]
    assert collect_column(asof_join(left_df, right_dfs), "rated") == [
        None,
        day(1),
        day(8),
        day(8),
        None,
    ]
    assert collect_column(asof_join(left_df, right_dfs, inclusive=True), "score") == [
        10,
        10,
        None,
        30,
        None,
    ]


def test_same_day_join_matches_left_join(series):
    left_df = series([("A", 1, 1), ("A", 2, 2), ("A", 4, 4), ("B", 2, 5)])
    right_df = series(
        [("A", 2, 20), ("A", 3, 30), ("C", 2, 40), ("B", 2, None)], value="y"
    )
    assert collect_rows(same_day_join(left_df, right_df)) == collect_rows(
        left_df.join(right_df, ["symbol", "date"], "left")
    )


def test_overlay_updates_replaces_and_inserts_whole_rows(series):
    merged_df = overlay_updates(
        series([("A", 1, 1), ("A", 2, 2)]),
        series([("A", 2, None), ("A", 3, 3)]),
        "is_new",
    )
    assert collect_rows(merged_df) == [
        ("A", day(1), 1, False),
        ("A", day(2), None, True),
        ("A", day(3), 3, True),
    ]


def test_null_resets_run_length(series):
    df = series(
        [("A", offset, x) for offset, x in enumerate([1, 1, None, None, 1, 1, 1, 2])]
    )
    assert collect_column(with_run_lengths(df, "x", "run"), "run") == [
        1,
        2,
        1,
        1,
        1,
        2,
        3,
        1,
    ]


@pytest.mark.parametrize("lengths", [(14, 63), (3, 5)])
def test_trailing_stats_match_brute_force_after_extreme_outlier(spark, lengths):
    rng = np.random.default_rng(4)
    values = np.r_[
        rng.normal(size=40),
        1e15,
        rng.normal(size=150),
        np.full(80, 0.1),
        np.full(70, np.nan),
        1,
    ]
    values[rng.random(len(values)) < 0.2] = np.nan
    is_marked = (rng.random(len(values)) < 0.05) | (np.arange(len(values)) % 100 < 3)
    records = [
        ("A", day(t), None if np.isnan(x) else x, is_marked[t] or None)
        for t, x in enumerate(values)
    ]
    df = create_small_dataframe(
        spark,
        [*records, ("B", day(-1), 9.0, None)],
        "symbol string, date date, x double, mark boolean",
    )
    specs = {
        "mean": TrailingStatistic("mean", "x", lengths[0], 2),
        "spread": TrailingStatistic("stddev", "x", lengths[1], 3),
    }

    def brute_force_trailing_stat(stat_fn, spec):
        windows = (
            pd.Series(values[max(t - spec.length, 0) : t]).dropna()
            for t in range(len(values))
        )
        return np.array(
            [
                stat_fn(window) if len(window) >= spec.at_least else np.nan
                for window in windows
            ]
        )

    all_rows_pdf = (
        with_trailing_stats(df, specs, ["symbol"])
        .where("symbol = 'A'")
        .orderBy("date")
        .toPandas()
    )
    marked_rows_pdf = (
        compute_trailing_stats_at(df, "mark", specs, ["symbol"])
        .orderBy("date")
        .toPandas()
    )
    for name, stat_fn in (("mean", statistics.mean), ("spread", statistics.stdev)):
        expected = brute_force_trailing_stat(stat_fn, specs[name])
        np.testing.assert_allclose(all_rows_pdf[name], expected, rtol=1e-10)
        np.testing.assert_allclose(
            marked_rows_pdf[name], expected[is_marked], rtol=1e-10
        )


def test_latest_record_is_selected_intact_and_flagged_once_per_key(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, NULL, id % 5) AS key", "id", "nullif(id, 5999) AS value"
    )
    expected = [
        (None, 5998, 5998),
        (0, 5995, 5995),
        (1, 5991, 5991),
        (2, 5997, 5997),
        (3, 5993, 5993),
        (4, 5999, None),
    ]
    assert collect_rows(get_latest_records(df, ["key"], ["id"])) == expected
    flagged_df = flag_latest(df, ["key"], ["id"], "is_last")
    assert flagged_df.count() == 6000
    assert collect_rows(flagged_df.where("is_last").drop("is_last")) == expected


def test_upsert_overwrites_with_null_and_preserves_other_columns(spark):
    target_df = create_small_dataframe(
        spark,
        [("A", "old", True), ("B", "old", False)],
        "key string, name string, flag boolean",
    )
    updates_df = create_small_dataframe(
        spark, [("A", None), ("C", "new")], "key string, name string"
    )
    merged_df = upsert(target_df, updates_df, ["key"])
    assert collect_rows(merged_df, "key", "name", "flag") == [
        ("A", None, True),
        ("B", "old", False),
        ("C", "new", None),
    ]
    assert collect_column(merged_df, "action", by="key") == [
        "updated",
        "kept",
        "inserted",
    ]
    assert collect_rows(
        upsert(merged_df.drop("action"), updates_df, ["key"]).drop("action")
    ) == collect_rows(merged_df.drop("action"))


@pytest.mark.parametrize(
    ("n_keys", "max_bytes", "max_share"),
    [(0, 800, 0), (20_000, 2**20, 0.01), (20_000, 800, 1)],
)
def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(
    spark, n_keys, max_bytes, max_share
):
    df = spark.range(100_000).selectExpr("id", "string(id % 7) AS tag")
    bloom = BloomFilter.of(df.where(F.col("id") < n_keys), max_bytes)
    candidates_df = df.where(bloom.might_contain("id", "tag"))
    n_true_positives, n_false_positives = candidates_df.agg(
        F.count_if(F.col("id") < n_keys), F.count_if(F.col("id") >= n_keys)
    ).first()
    assert n_true_positives == n_keys and n_false_positives <= max_share * 80_000
    assert 8 * len(bloom.bits.first().bits) <= max_bytes + 32 * 2**10


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "max_bytes", [2**16, 2**10], ids=["all-keys-in-the-filter", "busy-days-left-out"]
)
def test_upsert_above_broadcast_limit_shuffles_few_unchanged_rows(spark, max_bytes):
    def make_bars(ids_df, close):
        key_exprs = (
            "string(id % 1000) AS symbol",
            "date_from_unix_date(int(id div 1000)) AS date",
        )
        return ids_df.selectExpr(*key_exprs, f"{close} AS close")

    target_df = make_bars(spark.range(100_000), 1)
    restated_and_recent_df = spark.range(103_000).where("id % 331 = 0 OR id >= 99000")
    merged_df = upsert(
        target_df, make_bars(restated_and_recent_df, 2), ["symbol", "date"], max_bytes
    )
    counts_df = merged_df.groupBy("action", "close").count()
    assert sorted(map(tuple, counts_df.collect())) == [
        ("inserted", 2, 3000),
        ("kept", 1, 98_700),
        ("updated", 2, 1300),
    ]
    n_unchanged_shuffled = count_shuffled_rows(counts_df) - 3000 - 2 * 1300
    assert 0 < n_unchanged_shuffled < 0.01 * 98_700


def test_count_key_violations_reports_null_and_duplicate_keys(spark):
    keys_df = create_small_dataframe(
        spark,
        [("A", 1), ("A", 1), ("A", 1), ("A", 2), ("A", None), ("A", None)],
        "a string, b int",
    )
    assert collect_rows(
        count_key_violations({"pair": keys_df, "single": keys_df.select("a")}, "name")
    ) == [
        ("pair", 6, 2, 2),
        ("single", 6, 0, 5),
    ]


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    salted_df = salted_join(skewed_rows, lookup_df, ["key"], how, rows_per_task=100)
    assert collect_rows(salted_df) == collect_rows(
        skewed_rows.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.createDataFrame(skewed_rows.toArrow())
    lookup_df = session.range(50).selectExpr("id AS key")
    joined_df = salted_join(df, lookup_df, ["key"], "left", rows_per_task=50)
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 9000 / 5
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_distinct_keys_are_broadcast_only_within_size_limit(spark):
    df = spark.range(100).selectExpr("string(id) AS symbol")
    within_limit_df, over_limit_df = (
        df.join(select_distinct_keys(df, "symbol", limit), "symbol", "left_semi")
        for limit in (10_000, 100)
    )
    assert "BroadcastHashJoin" in get_physical_plan(within_limit_df)
    assert "BroadcastHashJoin" not in get_physical_plan(over_limit_df)
    assert within_limit_df.count() == over_limit_df.count() == 100


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, to mimic shuffles on large datasets."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_cumulative_counts_continue_across_partitions(uncoalesced):
    pdf = pd.DataFrame(
        {
            "g": np.arange(3000) % 7 // 5,
            "x": np.random.default_rng(1).integers(0, 400, 3000),
        }
    )
    counts_df = cumulative_counts(
        uncoalesced.createDataFrame(pdf), ["g"], "x", n=F.count("*")
    )
    expected = [
        (g, x, (group.x == x).sum(), (group.x < x).sum(), len(group))
        for g, group in pdf.groupby("g")
        for x in np.unique(group.x)
    ]
    assert collect_rows(counts_df, "g", "x", "n", "n_below", "n_total") == expected


@pytest.mark.parametrize("in_memory_limit", [0, 10**6])
def test_exact_quantiles_match_numpy(uncoalesced, in_memory_limit):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.standard_cauchy(60_001),
        "just_large": rng.normal(size=10_000),
        "mostly_zero": np.where(rng.random(30_000) < 0.5, 0.0, rng.random(30_000)),
        "few": np.array([1.0, 2.0, 3.0, 100.0]),
        "one": np.array([5.0]),
    }
    records = [
        (name, x) for name, values in groups.items() for x in [*values, None]
    ] + [("none", None)]
    df = create_small_dataframe(uncoalesced, records, "g string, x double").repartition(
        5
    )
    levels = {
        "least": 0.0,
        "lo": 0.01,
        "median": 0.5,
        "near_median": 0.5001,
        "hi": 0.99,
        "most": 1.0,
    }
    actual = {
        row.g: row
        for row in exact_quantiles(df, ["g"], "x", levels, in_memory_limit).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].n == len(values)
        expected = np.quantile(values, list(levels.values()))
        assert [actual[name][level] for level in levels] == pytest.approx(
            expected, rel=1e-9
        )


def test_pairwise_correlations_ignore_outliers_in_unpaired_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=25_000)
    is_missing = rng.random(len(x)) < 0.3
    pdf = pd.DataFrame(
        {
            "spiky": np.where(is_missing, 4.5e15, x),
            "gappy": np.where(is_missing, np.nan, x + rng.normal(size=len(x))),
            "far": 1e9 + x,
            "flat_where_paired": np.where(is_missing, x, 0.1),
            "empty": np.nan,
        }
    )
    df = spark.createDataFrame(pdf).replace(np.nan, None).repartition(2)
    pairs = pairwise_correlations(df, list(pdf)).collect()
    assert len(pairs) == 10
    for pair in pairs:
        paired_pdf = pdf[[pair.name_a, pair.name_b]].dropna()
        assert pair.n_pairs == len(paired_pdf)
        assert pair.corr == (
            pytest.approx(np.corrcoef(paired_pdf.T)[0, 1], abs=1e-7)
            if paired_pdf.nunique().min() > 1
            else None
        )
