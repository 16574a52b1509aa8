"""Edge case tests for column functions. The malformed values are synthetic."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gapline.functions import aggregates, numeric, parsing
from gapline.operators.reshape import create_small_dataframe
from gapline.schemas import MONEY


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of a dict to its value."""

    def assert_outputs(function, cases, data_type="double"):
        results = (
            create_small_dataframe(spark, [(case,) for case in cases], f"x {data_type}")
            .select(function(F.col("x")))
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_outputs


def test_finite_keeps_only_finite_values(check):
    null_cases = dict.fromkeys([math.nan, math.inf, -math.inf, None])
    check(lambda _: numeric.finite("x"), {1.7e308: 1.7e308, -2.5: -2.5, **null_cases})


def test_safe_div_returns_null_for_near_zero_divisors(check):
    check(
        lambda x: numeric.safe_div(F.lit(1.0), x),
        {0.0: None, 1e-7: None, 1e-6: 1e6, -1e-6: -1e6, None: None},
    )


def test_clip_preserves_null(check):
    check(
        lambda x: numeric.clip(x, 2.0),
        {None: None, -5.0: -2.0, 1.0: 1.0, math.inf: 2.0},
    )


def test_return_from_zero_base_is_clipped_to_bound(check):
    check(
        lambda x: numeric.clipped_return(x, F.lit(0.0), 0.5),
        {3.0: 0.5, -3.0: -0.5, 0.0: None, None: None},
    )


def test_relative_change_is_positive_for_smaller_loss(check):
    check(
        lambda x: numeric.relative_change(x, F.lit(-2.0), 2.0),
        {-1.0: 0.5, -3.0: -0.5, 100.0: 2.0},
    )


def test_signed_log1p_is_odd_function(check):
    check(numeric.signed_log1p, {1.0: math.log(2), -1.0: -math.log(2), 0.0: 0.0})


def test_sigmoid_handles_extreme_log_odds(check):
    check(numeric.sigmoid, {-1e4: 0.0, 0.0: 0.5, 1e4: 1.0})


def test_parse_number_accepts_only_finite_decimal_numbers(check):
    invalid_cases = dict.fromkeys(
        [
            "",
            "N/A",
            "1,250",
            "1d",
            "0x1p3",
            "NaN",
            "Infinity",
            "1e400",
            "true",
            "٣",
            None,
        ]
    )
    check(
        parsing.parse_number,
        {"1.5": 1.5, " -2e3 ": -2000.0, "+.5": 0.5, "7.": 7.0, **invalid_cases},
        "string",
    )


def test_parse_count_truncates_and_enforces_64_bit_range(check):
    boundary_cases = {
        str(2**63): None,
        str(-(2**63)): -(2**63),
        "-1e19": None,
        "9e18": 9 * 10**18,
    }
    check(
        parsing.parse_count,
        {"12.9": 12, "-12.9": -12, "abc": None, **boundary_cases},
        "string",
    )


def test_parse_date_trims_whitespace_and_requires_full_iso_date(check):
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29",
            "2024-1-1",
            "2024",
            "2024-01-01 09:30:00",
            "0000-01-01",
            " ",
            None,
        ]
    )
    check(
        parsing.parse_date,
        {"\t2024-02-29\n": dt.date(2024, 2, 29), **invalid_cases},
        "string",
    )


def test_parse_timestamp_ignores_daylight_saving(check):
    invalid_cases = dict.fromkeys(
        ["2025-03-09", "2025-03-09 24:00:00", "2025-03-09T02:30:00"]
    )
    check(
        parsing.parse_timestamp,
        {" 2025-03-09 02:30:00": dt.datetime(2025, 3, 9, 2, 30), **invalid_cases},
        "string",
    )


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        ("int", ["7", "-2147483648"], ["3.0", "1e2", "2147483648", "-"]),
        ("double", ["1e-5", "NaN", "-Infinity"], ["1e999", "12%", "1f"]),
        (MONEY, ["2.5E+09", "0.0000005"], ["NaN", "1e32", "1,250"]),
        ("date", ["2025-10-31"], ["31.10.25", "2025-02-30", "2025-10-31 "]),
    ],
)
def test_is_castable_validates_text_against_column_type(check, kind, good, bad):
    cases = dict.fromkeys(good, True) | dict.fromkeys(bad, False) | {None: None}
    check(lambda text: parsing.is_castable(text, kind), cases, "string")


def test_correlation_is_null_when_complete_pairs_are_constant(spark):
    df = create_small_dataframe(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.0, None)], "x double, y double"
    ).repartition(3)
    x, y = F.col("x"), F.col("y")
    assert df.agg(
        aggregates.correlation(x, y), aggregates.correlation(y, -y)
    ).first() == (None, pytest.approx(-1))
