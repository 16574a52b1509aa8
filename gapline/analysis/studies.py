"""Event studies of price movements around earnings reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.features.events import build_earnings_events, panel, with_gap
from gapline.features.fundamentals import get_dated_ratings
from gapline.features.names import TARGET
from gapline.features.reports import is_event
from gapline.functions.aggregates import fraction_where
from gapline.functions.numeric import DIVISION_FLOOR, non_negligible, simple_return
from gapline.functions.parsing import empty_to_null
from gapline.operators.ranks import (
    cumulative_counts,
    exact_quantiles,
    sketched_quantiles,
)
from gapline.operators.timeline import asof_join, with_run_lengths
from gapline.schemas import SYMBOLS
from gapline.session import materialize
from gapline.sources.tables import TableSource

# Surprises that are equal when rounded to this many decimal places fall in the same bucket.
_SURPRISE_DECIMALS = 9

_GAP_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def get_surprise_events(source: TableSource) -> DataFrame:
    """Return the events that have both an EPS surprise and a gap."""
    return (
        build_earnings_events(source)
        .select("symbol", "date", "eps_surprise_pct", "eps_pos", TARGET)
        .dropna()
    )


def summarize_gaps_by(events: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the event count, mean gap and fraction of upward gaps per group."""
    return events.groupBy(*group_cols).agg(*_gap_aggregates())


def with_grade(events: DataFrame, source: TableSource) -> DataFrame:
    """Add ``grade``: the company's pre-report rating, trimmed and uppercased, or 'UNRATED' if missing."""
    grade = F.coalesce(empty_to_null(F.upper(F.trim("rating"))), F.lit("UNRATED"))
    ratings = {
        date_col: df.select("symbol", date_col, "rating")
        for date_col, df in get_dated_ratings(source).items()
    }
    return asof_join(events, ratings).withColumn("grade", grade)


def summarize_gaps_by_decile(events: DataFrame) -> DataFrame:
    """Compute the gap summary and exact median gap per EPS surprise decile. Ties share a decile.

    Only the ten decile lower bounds are collected from the ranking, so a skewed surprise value,
    such as zero, is never used as a join key.
    """
    events = materialize(
        events.withColumn("rounded", F.round("eps_surprise_pct", _SURPRISE_DECIMALS))
    )
    ranked = cumulative_counts(events, [], "rounded", n=F.count("*"))
    edges = (
        ranked.groupBy(F.expr("1 + 10 * n_below DIV n_total"))
        .agg(F.min("rounded"))
        .collect()
    )
    decile_exprs = (
        F.when(F.col("rounded") >= edge, decile)
        for decile, edge in sorted(edges, reverse=True)
    )
    bucketed = events.withColumn("decile", F.coalesce(*decile_exprs, F.lit(1)))

    range_aggs = (
        F.min("eps_surprise_pct").alias("min_surprise"),
        F.max("eps_surprise_pct").alias("max_surprise"),
    )
    medians = exact_quantiles(bucketed, ["decile"], TARGET, {"median_gap": 0.5}).drop(
        "n"
    )
    return (
        bucketed.groupBy("decile")
        .agg(*_gap_aggregates(), *range_aggs)
        .join(medians, "decile")
    )


def build_symbol_profiles(events: DataFrame) -> DataFrame:
    """Compute each symbol's beat rate, longest beat streak, mean absolute gap and slope of gap on surprise."""
    surprise = F.col("eps_surprise_pct")
    is_beat = F.col("eps_pos") == 1
    surprises_differ = F.max(surprise) - F.min(surprise) >= DIVISION_FLOOR
    return (
        with_run_lengths(events, "eps_pos", "streak")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_events"),
            fraction_where(is_beat).alias("beat_share"),
            F.avg(F.abs(TARGET)).alias("mean_abs_gap"),
            F.max(F.when(is_beat, F.col("streak")).otherwise(0)).alias(
                "longest_beat_streak"
            ),
            F.when(surprises_differ, F.regr_slope(TARGET, surprise)).alias(
                "gap_per_surprise"
            ),
        )
    )


def compute_average_price_paths(
    source: TableSource, bars_before: int = 5, bars_after: int = 20
) -> DataFrame:
    """Compute the mean return from the pre-report close at each bar offset, for beats, meets and misses."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    event_window = symbol_window.rowsBetween(-bars_before, bars_after)
    actual = F.col("eps")
    estimate = non_negligible(F.col("eps_est"))
    outcome = (
        F.when(actual > estimate, "beat")
        .when(actual == estimate, "meet")
        .when(actual < estimate, "miss")
    )
    paths = panel(source).select(
        outcome.alias("outcome"),
        F.lag("close").over(symbol_window).alias("base"),
        # Use zero as a placeholder for a missing close, because collect_list skips NULLs.
        F.collect_list(F.zeroifnull("close")).over(event_window).alias("closes"),
        F.greatest(1 - F.row_number().over(symbol_window), F.lit(-bars_before)).alias(
            "first_offset"
        ),
    )
    exploded = paths.dropna().select(
        "outcome", "base", "first_offset", F.posexplode("closes").alias("step", "close")
    )
    cum_return = _return_if_prices_positive("close", "base")
    return (
        exploded.filter(cum_return.isNotNull())
        .groupBy("outcome", (F.col("first_offset") + F.col("step")).alias("bar_offset"))
        .agg(
            F.count("*").alias("n_events"),
            F.avg(cum_return).alias("mean_return"),
            fraction_where(cum_return > 0).alias("up_share"),
        )
    )


def find_largest_gaps(source: TableSource, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest unclipped gaps per calendar quarter and direction, with company names.

    Spark applies the rank limit in each task before the shuffle, so even a large quarter shuffles few rows.
    """
    gap = _return_if_prices_positive("next_open", "pre_close")
    gaps = (
        build_earnings_events(source)
        .filter(gap != 0)
        .select(
            F.trunc("date", "quarter").alias("quarter_start"),
            F.when(gap > 0, "up").otherwise("down").alias("side"),
            "symbol",
            "date",
            gap.alias("raw_gap"),
        )
    )
    rank_window = Window.partitionBy("quarter_start", "side").orderBy(
        F.abs("raw_gap").desc(), "symbol", "date"
    )
    top_gaps = gaps.withColumn("gap_rank", F.row_number().over(rank_window)).filter(
        F.col("gap_rank") <= top_n
    )
    return top_gaps.join(
        source.read(SYMBOLS).select("symbol", "name"), "symbol", "left"
    )


def compute_gap_quantiles(source: TableSource) -> DataFrame:
    """Compute approximate quantiles of the unclipped two-day gap per year, for earnings and non-earnings days."""
    gaps = with_gap(panel(source)).select(
        F.year("date").alias("bar_year"),
        is_event().alias("is_earnings_day"),
        _return_if_prices_positive("next_open", "pre_close").alias("gap"),
    )
    quantiles = sketched_quantiles(
        gaps.dropna(), ["bar_year", "is_earnings_day"], "gap", _GAP_QUANTILES
    )
    return quantiles.withColumnRenamed("n", "n_bars")


def _gap_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_events"),
        F.avg(TARGET).alias("mean_gap"),
        fraction_where(F.col(TARGET) > 0).alias("up_share"),
    ]


def _return_if_prices_positive(price_col: str, base_col: str) -> Column:
    """Compute the simple return if both prices are positive, otherwise NULL."""
    return F.when(
        (F.col(price_col) > 0) & (F.col(base_col) > 0),
        simple_return(F.col(price_col), F.col(base_col)),
    )
