"""Parse earnings reports from raw API responses, covering full histories and live calls made for scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.config import RequestConfig
from gapline.functions.parsing import parse_date, parse_number
from gapline.operators.versions import get_latest_records
from gapline.sources.responses import (
    ARRIVAL_ORDER,
    HTTP_OK,
    Endpoint,
    calls,
    parse_records,
    build_string_struct,
)

# Maps table columns to vendor field names.
_FIGURES = {
    "eps_actual": "epsActual",
    "eps_estimated": "epsEstimated",
    "revenue_actual": "revenueActual",
    "revenue_estimated": "revenueEstimated",
}

# Case-sensitive field aliases for each column in a live response, in priority order.
_LIVE_KEYS = {
    "symbol": ("symbol", "Symbol"),
    "date": ("date", "Date"),
    "eps": ("eps", "Eps", "epsActual", "eps_actual"),
    "eps_est": ("epsEstimated", "EpsEstimated", "eps_estimated"),
    "rev": ("revenue", "Revenue", "revenueActual", "revenue_actual"),
    "rev_est": ("revenueEstimated", "RevenueEstimated", "revenue_estimated"),
}

EARNINGS = Endpoint(
    "earnings", build_string_struct("date", "lastUpdated", *_FIGURES.values())
)
LIVE_EARNINGS = Endpoint("earnings_live", "map<string, string>")


def report_values(record: Column) -> list[Column]:
    """Return the typed non-key columns of an earnings report."""
    return [
        *(parse_number(record[key]).alias(name) for name, key in _FIGURES.items()),
        parse_date(F.substring(record["lastUpdated"], 1, len("yyyy-MM-dd"))).alias(
            "updated_from_date"
        ),
        F.lit(None).cast("string").alias("time"),
        F.lit(None).cast("date").alias("fiscal_date_ending"),
    ]


def parse_report_versions(responses: DataFrame) -> DataFrame:
    """Parse earnings histories into typed reports with ``ARRIVAL_ORDER`` columns, dropping rows with NULL keys."""
    record = F.col("record")
    parsed = parse_records(responses, EARNINGS).select(
        "symbol",
        parse_date(record["date"]).alias("report_date"),
        *report_values(record),
        *ARRIVAL_ORDER,
    )
    return parsed.dropna(subset=["symbol", "report_date"])


def parse_live_reports(responses: DataFrame) -> DataFrame:
    """Parse live responses into typed reports with ``ARRIVAL_ORDER`` columns, dropping rows without a valid date.

    Field aliases are resolved once per response: each column uses the first alias present in any record,
    even if its value is NULL.
    """
    return _cast_live_reports(calls(responses, LIVE_EARNINGS)).drop("asked_symbol")


def filter_to_fetch_window(
    reports: DataFrame, config: RequestConfig = RequestConfig()
) -> DataFrame:
    """Filter live reports to the lookback and lookahead window around their fetch date."""
    days_ahead = F.datediff("date", F.col("fetched_at").cast("date"))
    return reports.filter(
        days_ahead.between(-config.lookback_days, config.lookahead_days)
    )


def get_latest_live_responses(responses: DataFrame) -> DataFrame:
    """Return each symbol's latest live response with a record array, even an empty one. Each is a full history."""
    valid_responses = calls(responses, LIVE_EARNINGS).dropna(
        subset=["symbol", "elements"]
    )
    return get_latest_records(
        valid_responses.select("symbol", "fetched_at", "response_id", "elements"),
        ["symbol"],
        ARRIVAL_ORDER[:2],
    )


def build_live_histories(latest_responses: DataFrame) -> DataFrame:
    """Return the last report per symbol and date from the output of ``get_latest_live_responses``.

    Reports that do not match the requested symbol are dropped.
    """
    matching_reports = (
        _cast_live_reports(latest_responses)
        .filter(F.col("symbol") == F.col("asked_symbol"))
        .drop("asked_symbol")
    )
    return get_latest_records(matching_reports, ["symbol", "date"], ["pos"])


def find_live_errors(responses: DataFrame) -> DataFrame:
    """Return live calls without a record array, classified as 'call_failed', 'invalid_json' or 'not_an_array'."""
    error = (
        F.when(~F.col("status").eqNullSafe(HTTP_OK), "call_failed")
        .when(~F.col("succeeded"), "invalid_json")
        .otherwise("not_an_array")
    )
    invalid_responses = calls(responses, LIVE_EARNINGS).filter(
        F.col("elements").isNull()
    )
    return invalid_responses.select(
        "response_id", "symbol", "status", "fetched_at", error.alias("error")
    )


def _cast_live_reports(parsed_responses: DataFrame) -> DataFrame:
    def has_key(key: str) -> Column:
        return F.exists("elements", lambda record: F.map_contains_key(record, key))

    def get_field(name: str) -> Column:
        return F.try_element_at("record", F.col(f"_keys.{name}"))

    resolved_keys = (
        F.coalesce(*(F.when(has_key(key), key) for key in keys)).alias(name)
        for name, keys in _LIVE_KEYS.items()
    )
    with_keys = parsed_responses.withColumn("_keys", F.struct(*resolved_keys))
    reports = with_keys.select(
        "*", F.posexplode_outer("elements").alias("pos", "record")
    ).select(
        *ARRIVAL_ORDER,
        F.coalesce(get_field("symbol"), "symbol").alias("symbol"),
        parse_date(get_field("date")).alias("date"),
        *(
            parse_number(get_field(name)).alias(name)
            for name in ("eps", "eps_est", "rev", "rev_est")
        ),
        F.col("symbol").alias("asked_symbol"),
    )
    return reports.dropna(subset="date")
