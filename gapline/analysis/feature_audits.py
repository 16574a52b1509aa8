"""Training data audits: dropped reports, training-serving skew and look-ahead leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.config import RequestConfig
from gapline.features import inputs, names
from gapline.features.events import panel, build_panel_events, with_required_values
from gapline.features.fundamentals import with_dcf_upside, with_fundamentals
from gapline.features.reports import (
    EARLIER_EVENTS,
    MEASURES,
    is_event,
    with_earlier_events,
)
from gapline.operators.timeline import same_day_join
from gapline.schemas import DAILY_PRICES, DCF, EARNINGS_CALENDAR, RATINGS, Table
from gapline.sources.tables import TableSource

# These flags default to 0, so they only reflect real data when their source column is not NULL.
_FLAG_SOURCE_COLUMNS = {
    "eps_pos": "eps_surprise_pct",
    "rev_pos": "rev_surprise_pct",
    "eps_ttm_pos": "eps_ttm",
}


def audit_report_filters(source: TableSource) -> DataFrame:
    """Label each stored report with the first filter that drops it from the training data, or 'kept'."""
    outcome = (
        F.when(F.isnull("eps"), "no_eps")
        .when(F.isnull("pre_close"), "no_pre_close")
        .when(
            F.isnull("eps_surprise_pct") | F.isnull("rev_surprise_pct"), "no_surprise"
        )
        .when(F.isnull("vol_21d_pre"), "no_volatility")
        .when(F.isnull(names.TARGET), "no_target")
        .otherwise("kept")
    )
    join_keys = list(EARNINGS_CALENDAR.key)
    reports = inputs.reports(source.read(EARNINGS_CALENDAR), "report_date")
    daily_panel = same_day_join(inputs.bars(source.read(DAILY_PRICES)), reports)
    matched = with_required_values(daily_panel, at="report_date").select(
        *join_keys, outcome.alias("outcome")
    )
    return (
        reports.select(join_keys)
        .join(matched, join_keys, "left")
        .fillna("no_bar", "outcome")
    )


def find_truncated_lookbacks(
    source: TableSource, config: RequestConfig = RequestConfig()
) -> DataFrame:
    """Count events per symbol whose prior events are used in training but fall outside the scoring lookback."""
    events = with_earlier_events(panel(source).filter(is_event()))
    days_since_previous, *_, days_since_fourth = (
        F.datediff("date", f"{name}.date") for name in EARLIER_EVENTS
    )
    return events.groupBy("symbol").agg(
        F.count("*").alias("n_events"),
        F.count_if(days_since_previous > config.lookback_days).alias("n_lose_previous"),
        F.count(days_since_fourth).alias("n_with_four"),
        F.count_if(days_since_fourth > config.lookback_days).alias("n_lose_fourth"),
        F.max(days_since_fourth).alias("needed_lookback_days"),
    )


def find_leaked_features(source: TableSource) -> DataFrame:
    """Return one row per event and feature value that depends on data dated after the pre-report close.

    ``known_on`` is the date of that data, ``source`` is its table, and ``cause`` is one of:

    - 'own_report': the feature uses the event's actual figures. This is by design, but it means a
      prediction cannot be acted on at the pre-report close.
    - 'revised_report': the vendor later revised a prior report used by the feature. Growth rates
      also use the event's own report and are attributed to whichever of the two is more recent.
    - 'dated_after_close': a valuation or rating is dated between that close and the report date.
    - 'undated_snapshot': the snapshot's load date, its only known date, is after that close.

    Price and volume features only use prior bars, so they never appear.
    """
    bars = inputs.bars(source.read(DAILY_PRICES))
    reports = inputs.reports(source.read(EARNINGS_CALENDAR), "updated_from_date")
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    revisions = {
        "revised_on": F.max("updated_from_date").over(
            symbol_window.rowsBetween(-len(EARLIER_EVENTS), -1)
        ),
        "qoq_revised_on": F.lag("updated_from_date").over(symbol_window),
        "yoy_revised_on": F.lag("updated_from_date", len(EARLIER_EVENTS)).over(
            symbol_window
        ),
    }
    events = (
        build_panel_events(same_day_join(bars, reports))
        .withColumns(revisions)
        .filter(F.col("pre_close").isNotNull())
    )
    events = with_dcf_upside(with_fundamentals(events, source))

    own_report_features = (*names.SURPRISE_FEATURES, *names.INTERACTION_FEATURES)
    lineage = [
        _lineage_struct("own_report", EARNINGS_CALENDAR, "date", own_report_features),
        _lineage_struct(
            "revised_report", EARNINGS_CALENDAR, "revised_on", names.VALUATION_FEATURES
        ),
        _lineage_struct("dated_after_close", DCF, "dcf_date", ["dcf_to_preclose"]),
        _lineage_struct(
            "dated_after_close", RATINGS, "ratings_date", names.RATING_FEATURES
        ),
    ]
    for period in ("qoq", "yoy"):
        revised_on = F.col(f"{period}_revised_on")
        growth_features = [f"{measure}_{period}" for measure in MEASURES]
        cause = F.when(revised_on > F.col("date"), "revised_report").otherwise(
            "own_report"
        )
        lineage.append(
            _lineage_struct(
                cause,
                EARNINGS_CALENDAR,
                F.greatest("date", revised_on),
                growth_features,
            )
        )
    for table, features in inputs.SNAPSHOTS.items():
        load_date_col = f"{table.name}_loaded_on"
        load_dates = source.read(table).select(
            "symbol", F.col("loaded_at").cast("date").alias(load_date_col)
        )
        events = events.join(load_dates, "symbol", "left")
        lineage.append(
            _lineage_struct("undated_snapshot", table, load_date_col, features)
        )

    return (
        events.select(
            "symbol",
            "date",
            F.col("pre_date").alias("pre_close_date"),
            F.inline(F.array(*lineage)),
        )
        .withColumn("days_late", F.datediff("known_on", "pre_close_date"))
        .filter(F.col("days_late") > 0)
        .select(
            "symbol",
            "date",
            F.inline("cells"),
            "cause",
            "source",
            "pre_close_date",
            "known_on",
            "days_late",
        )
        .dropna(subset="value")
    )


def _lineage_struct(
    cause: Column | str, table: Table, known_on: Column | str, features: Sequence[str]
) -> Column:
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, nvl2({_FLAG_SOURCE_COLUMNS.get(name, name)}, double({name}), NULL) AS value)"
        for name in features
    )
    return F.struct(
        F.lit(cause).alias("cause"),
        F.lit(table.name).alias("source"),
        F.to_date(known_on).alias("known_on"),
        F.expr(f"array({feature_structs})").alias("cells"),
    )
