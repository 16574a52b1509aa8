"""Batch-score what-if requests with a model bundle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.config import Config
from gapline.features.inputs import REPORT_FIGURES
from gapline.features.requests import (
    SNAPSHOT_INPUTS,
    STATUS_OK,
    deduplicate_requests,
    featured_requests,
    join_window,
)
from gapline.ingest.earnings import (
    get_latest_live_responses,
    build_live_histories,
    parse_live_reports,
)
from gapline.ml.bundle import ModelBundle
from gapline.operators.joins import salted_join
from gapline.operators.reshape import union_by_name
from gapline.operators.versions import get_latest_records, upsert
from gapline.schemas import EARNINGS_CALENDAR
from gapline.session import materialize
from gapline.sources.responses import ARRIVAL_ORDER
from gapline.sources.tables import OverlaySource, TableSource

PREDICTION_COLUMNS = {
    "request_id": "bigint",
    "symbol": "string",
    "requested_date": "date",
    "effective_date": "date",
    "date_gap_days": "int",
    "status": "string",
    "prob_up": "double",
    "prob_down": "double",
    "expected_ret": "double",
}


def score_requests(
    requests: DataFrame, source: TableSource, bundle: ModelBundle
) -> DataFrame:
    """Build each request's features with the bundle's config and add its predictions.

    A request that cannot be matched to a trading day keeps its row, with a status and NULL predictions.
    """
    scored = bundle.score(featured_requests(requests, source, bundle.config))
    predictions = {
        name: F.when(F.col("status") == STATUS_OK, F.col(name))
        for name in ("prob_up", "expected_ret")
    }
    return scored.withColumns(predictions).withColumn("prob_down", 1 - F.col("prob_up"))


def prepare_requests(
    raw_requests: DataFrame, source: TableSource, config: Config
) -> DataFrame:
    """Deduplicate the requests, add their status and features, and materialize the result."""
    return materialize(
        featured_requests(deduplicate_requests(raw_requests), source, config)
    )


def predict(
    raw_requests: DataFrame,
    source: TableSource,
    model_folder: str,
    prepared: DataFrame | None = None,
) -> DataFrame:
    """Score each distinct request with the saved models, and return the predictions with their main inputs.

    To reuse the output of ``prepare_requests``, pass it as ``prepared``. It must be built with these models' config.
    """
    bundle = ModelBundle.load(raw_requests.sparkSession, model_folder)
    if prepared is None:
        prepared = prepare_requests(raw_requests, source, bundle.config)
    output_columns = (*PREDICTION_COLUMNS, *SNAPSHOT_INPUTS)
    is_valid = F.col("status") == STATUS_OK
    passthrough_columns = [name for name in prepared.columns if name in output_columns]
    scored = union_by_name(
        [
            bundle.score(prepared.filter(is_valid), keep=passthrough_columns),
            prepared.filter(~is_valid).select(passthrough_columns),
        ]
    )
    return scored.withColumn("prob_down", 1 - F.col("prob_up")).select(*output_columns)


def predict_live(
    raw_requests: DataFrame,
    responses: DataFrame,
    source: TableSource,
    model_folder: str,
) -> DataFrame:
    """Like ``predict``, but use the vendor's latest live report history instead of the stored calendar.

    ``n_live_reports`` counts the live reports in a request's window. There is no fallback to stored reports: a
    request whose symbol has no usable live response gets the status 'no_live_response' and no prediction.
    """
    bundle = ModelBundle.load(raw_requests.sparkSession, model_folder)
    requests = materialize(deduplicate_requests(raw_requests))
    latest_responses = materialize(get_latest_live_responses(responses))
    reports = materialize(build_live_histories(latest_responses))
    join_keys = ["symbol", "requested_date"]

    matched_keys = materialize(
        requests.select(join_keys)
        .distinct()
        .join(latest_responses, "symbol", "left_semi")
    )
    in_window = join_window(
        matched_keys, reports.select("symbol", "date"), bundle.config.requests
    )
    counts = matched_keys.join(
        in_window.groupBy(join_keys).agg(F.count("*").alias("n_live_reports")),
        join_keys,
        "left",
    )
    requests_with_counts = salted_join(
        requests, counts.fillna(0, "n_live_reports"), join_keys, "left"
    )
    scored = score_requests(
        requests_with_counts,
        OverlaySource(source, {EARNINGS_CALENDAR: _to_calendar_schema(reports)}),
        bundle,
    )

    is_missing_response = (F.col("status") == STATUS_OK) & F.col(
        "n_live_reports"
    ).isNull()
    scored = scored.withColumn(
        "status",
        F.when(is_missing_response, "no_live_response").otherwise(F.col("status")),
    )
    input_columns = ("n_live_reports", *SNAPSHOT_INPUTS, "eps_ttm")
    result_columns = ("prob_up", "prob_down", "expected_ret", *input_columns)
    masked = scored.withColumns(
        {
            name: F.when(F.col("status") == STATUS_OK, F.col(name))
            for name in result_columns
        }
    )
    return masked.select(*PREDICTION_COLUMNS, *input_columns)


def with_live_reports(source: TableSource, responses: DataFrame) -> TableSource:
    """Overlay the latest live reports on the earnings calendar of ``source``, for scoring before the next load.

    Live reports are included regardless of fetch time; they are filtered to each request's window downstream.
    """
    latest_reports = get_latest_records(
        parse_live_reports(responses).dropna(subset="symbol"),
        ["symbol", "date"],
        ARRIVAL_ORDER,
    )
    updates = materialize(_to_calendar_schema(latest_reports))
    merged = upsert(
        source.read(EARNINGS_CALENDAR), updates, EARNINGS_CALENDAR.key
    ).drop("action")
    return OverlaySource(source, {EARNINGS_CALENDAR: merged})


def build_surprise_scenarios(
    events: DataFrame, eps_steps: Sequence[int], rev_steps: Sequence[int]
) -> DataFrame:
    """Build a request grid for each symbol's latest event, with actuals offset from estimates by percentage steps."""

    def build_override(measure: str) -> Column:
        estimate = F.col(f"{measure}_est")
        return (estimate + F.abs(estimate) * F.col(f"{measure}_step") / 100).alias(
            f"override_{measure}"
        )

    return (
        get_latest_records(
            events.select("symbol", "date", "eps_est", "rev_est"), ["symbol"], ["date"]
        )
        .withColumn("eps_step", F.explode(F.lit(list(eps_steps))))
        .withColumn("rev_step", F.explode(F.lit(list(rev_steps))))
        .select(
            "symbol",
            "eps_step",
            "rev_step",
            F.col("date").alias("requested_date"),
            build_override("eps"),
            build_override("rev"),
            *(
                F.lit(None).cast("double").alias(f"override_{name}")
                for name in ("eps_est", "rev_est")
            ),
        )
    )


def _to_calendar_schema(reports: DataFrame) -> DataFrame:
    return reports.drop(*ARRIVAL_ORDER).withColumnsRenamed(
        {"date": "report_date", **REPORT_FIGURES}
    )
