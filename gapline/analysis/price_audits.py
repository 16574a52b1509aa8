"""Price data audits: invalid bars, missing bars, restatements, feed coverage and hourly reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.features import inputs
from gapline.features.events import panel
from gapline.functions.numeric import finite
from gapline.ingest.prices import DELIVERY_ORDER, PRICES, drop_undated_deliveries
from gapline.operators.reshape import build_label_grid, union_by_name
from gapline.operators.timeline import with_run_lengths
from gapline.schemas import DAILY_PRICES
from gapline.sources.tables import TableSource

_BAR_VALUE_COLUMNS = (*PRICES, "volume")

# A close outside these multiples of the previous close is more likely bad data or a stock split than a real move.
_JUMP_DOWN, _JUMP_UP = 0.5, 1.5

# Each theta sketch retains 2 ** 14 hashes, giving a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def count_invalid_bars(bars: DataFrame) -> DataFrame:
    """Count the bars that would distort features and targets, per symbol and issue type."""
    close = F.col("close")
    prev_close = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    is_jump = (
        (close > 0)
        & (prev_close > 0)
        & ~close.between(prev_close * _JUMP_DOWN, prev_close * _JUMP_UP)
    )
    return (
        with_run_lengths(bars.withColumn("jumped", is_jump), "close", "flat_run")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if(F.greatest(*map(F.isnull, _BAR_VALUE_COLUMNS))).alias(
                "n_missing"
            ),
            F.count_if(F.least(*PRICES) <= 0).alias("n_nonpositive"),
            F.count_if(F.col("high") < F.col("low")).alias("n_inverted"),
            F.count_if(F.col("volume") == 0).alias("n_zero_volume"),
            F.count_if("jumped").alias("n_jumps"),
            F.max(F.when(close.isNotNull(), F.col("flat_run")).otherwise(0)).alias(
                "longest_flat_run"
            ),
        )
    )


def find_missing_bar_ranges(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Find ranges of trading days missing between a symbol's consecutive bars, and count the reports in each.

    Trading days are numbered, so range lengths come from subtraction without enumerating missing days. The
    trading calendar has one row per date, so it is small enough to sort in a single task and broadcast.
    """
    market_window = Window.orderBy("date")
    calendar = (
        bars.select("date")
        .distinct()
        .withColumns(
            {
                "market_day": F.row_number().over(market_window),
                "next_day": F.lead("date").over(market_window),
            }
        )
    )
    indexed_bars = bars.select("symbol", "date").join(F.broadcast(calendar), "date")
    timeline = indexed_bars.unionByName(
        reports.select("symbol", "date"), allowMissingColumns=True
    )
    symbol_window = Window.partitionBy("symbol").orderBy("date")

    def count_skipped(index_col: str) -> Column:
        return (F.col(index_col) - F.lag(index_col).over(symbol_window) - 1).cast(
            "bigint"
        )

    # In a symbol's timeline, any date between two consecutive bars is a report date.
    ranked_bars = timeline.withColumn(
        "own_day", F.dense_rank().over(symbol_window)
    ).dropna(subset="market_day")
    return ranked_bars.select(
        "symbol",
        F.lag("date").over(symbol_window).alias("bar_before"),
        F.col("date").alias("bar_after"),
        F.lag("next_day").over(symbol_window).alias("first_missing"),
        count_skipped("market_day").alias("n_missing"),
        count_skipped("own_day").alias("n_reports"),
    ).filter(F.col("n_missing") > 0)


def find_restated_bars(source: TableSource, feed: DataFrame) -> DataFrame:
    """Find stored bars that the latest feed records would change, and flag changes that affect a target.

    Most feed records are dated after the last stored bar and are filtered out in the scan.
    """
    (max_stored_date,) = source.read(DAILY_PRICES).agg(F.max("date")).first()
    latest_records = (
        feed.filter(F.col("date") <= max_stored_date)
        .select(
            "symbol",
            "date",
            *DELIVERY_ORDER,
            *(finite(name).alias(name) for name in PRICES),
            "volume",
        )
        .distinct()
        .groupBy("symbol", "date")
        .agg(
            F.max_by(F.struct(*_BAR_VALUE_COLUMNS), F.struct(*DELIVERY_ORDER)).alias(
                "new"
            ),
            F.count("*").alias("n_versions"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    stored_bars = panel(source).withColumns(
        {
            "before_event": F.lead("eps").over(symbol_window).isNotNull(),
            "after_event": F.lag("eps").over(symbol_window).isNotNull(),
        }
    )
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.col(f"new.{name}"))
        for name in _BAR_VALUE_COLUMNS
    }
    affects_target = (change_flags["close"] & F.col("before_event")) | (
        change_flags["open"] & F.col("after_event")
    )
    return (
        stored_bars.join(latest_records, ["symbol", "date"])
        .select(
            "symbol",
            "date",
            F.concat_ws(
                ",", *(F.when(changed, name) for name, changed in change_flags.items())
            ).alias("changed"),
            "n_versions",
            F.col("close").alias("old_close"),
            F.col("new.close").alias("new_close"),
            affects_target.alias("moves_target"),
        )
        .filter(F.col("changed") != "")
    )


def reconcile_hourly(hourly_bars: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Aggregate hourly bars by day and compare them with the stored daily bars."""

    def bar_time_if_not_null(price_col: str) -> Column:
        return F.when(F.col(price_col).isNotNull(), F.col("bar_time"))

    rolled_up = hourly_bars.groupBy(
        "symbol", F.col("bar_time").cast("date").alias("date")
    ).agg(
        F.count("*").alias("n_bars"),
        F.min_by("open", bar_time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", bar_time_if_not_null("close")).alias("close"),
        F.sum(F.col("volume").cast("double")).alias("volume"),
    )
    daily_bars = inputs.bars(daily_prices).select(
        "symbol", "date", F.struct(*_BAR_VALUE_COLUMNS).alias("daily")
    )
    high_in_range = F.col("high") <= F.col("daily.high")
    low_in_range = F.col("low") >= F.col("daily.low")
    return rolled_up.join(daily_bars, ["symbol", "date"], "left").select(
        *rolled_up.columns,
        F.col("daily").isNotNull().alias("has_daily_bar"),
        F.try_divide("close", "daily.close").alias("close_ratio"),
        F.try_divide("volume", "daily.volume").alias("volume_ratio"),
        F.when(
            high_in_range.isNotNull() & low_in_range.isNotNull(),
            high_in_range & low_in_range,
        ).alias("inside_range"),
    )


def summarize_feed_coverage(feed: DataFrame) -> DataFrame:
    """Count feed records and approximate distinct symbols and bars, per load month and overall (period 'all').

    The feed is scanned once: the overall row merges the monthly sketches. A merged theta sketch retains
    only the smallest hashes, so estimates are unaffected by duplicates and row order.
    """
    key_hashes = {
        "approx_symbols": F.xxhash64("symbol"),
        "approx_bars": F.xxhash64("symbol", "date"),
    }
    sketches = (
        F.theta_sketch_agg(key_hash, _HLL_LG_CONFIG_K).alias(name)
        for name, key_hash in key_hashes.items()
    )
    periods = (
        drop_undated_deliveries(feed)
        .groupBy(F.year("loaded_at").alias("year"), F.month("loaded_at").alias("month"))
        .agg(F.count("*").alias("n_rows"), *sketches)
        .withColumn(
            "period",
            F.explode(
                F.array(F.format_string("%04d-%02d", "year", "month"), F.lit("all"))
            ),
        )
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _HLL_LG_CONFIG_K)).alias(name)
        for name in key_hashes
    )
    with_overall = union_by_name(
        [periods, build_label_grid(feed.sparkSession, period=["all"])]
    )
    return with_overall.groupBy("period").agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"), *estimates
    )
