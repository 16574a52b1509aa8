"""Features for what-if requests.

A request uses only its symbol's bars and reports in a window around its date, and may override the
report figures on its effective date. Overrides affect only the final, row-wise feature step, so
history features are computed once per distinct symbol and date. That work is bounded by the number of
calendar dates regardless of request volume, and the result is joined back with hot keys salted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.config import DATE_MODES, Config, RequestConfig
from gapline.features import inputs
from gapline.features.bars import (
    FEATURE_LOOKBACK_BARS,
    VOLUME_LOOKBACK_BARS,
    with_bar_features,
)
from gapline.features.events import panel
from gapline.features.fundamentals import with_dcf_upside, with_fundamentals
from gapline.features.names import GROWTH_FEATURES
from gapline.features.reports import (
    mask_events_before,
    is_event,
    with_earlier_events,
    with_report_features,
)
from gapline.functions.numeric import finite
from gapline.operators.joins import broadcast_if_small, salted_join
from gapline.operators.timeline import lead_non_null, lag_non_null, same_day_join
from gapline.operators.versions import get_latest_records
from gapline.schemas import DAILY_PRICES, EARNINGS_CALENDAR
from gapline.session import materialize
from gapline.sources.periods import Period
from gapline.sources.tables import OverlaySource, SymbolSubset, TableSource

STATUS_OK = "ok"

# Maps each report figure to the request column that can override it.
OVERRIDES = {
    "eps": "eps_actual",
    "eps_est": "eps_est",
    "rev": "rev_actual",
    "rev_est": "rev_est",
}

# Inputs returned with a prediction so that the requester can verify them.
SNAPSHOT_INPUTS = (
    "eps_est",
    "eps",
    "rev_est",
    "rev",
    "eps_surprise_pct",
    "rev_surprise_pct",
    "eps_surprise_pct_slog",
    "rev_surprise_pct_slog",
    *GROWTH_FEATURES,
    "dcf_value",
    "dcf_to_preclose",
    "piotroski_score",
    "altman_z_score",
)

_REQUEST_DAY_KEY = ("symbol", "requested_date")
_SHARED_HISTORY_ID = dt.date.min.isoformat()
_HISTORY_ROWS_PER_TASK = 1_000_000


def deduplicate_requests(raw_requests: DataFrame) -> DataFrame:
    """Return the latest record per request as ``request_id, symbol, requested_date, override_<figure>``."""
    return get_latest_records(raw_requests, ["request_id"], ["requested_at"]).select(
        "request_id",
        "symbol",
        F.col("date").alias("requested_date"),
        *(
            finite(column).alias(f"override_{figure}")
            for figure, column in OVERRIDES.items()
        ),
    )


def resolve_dates(
    requests: DataFrame,
    source: TableSource,
    config: RequestConfig = RequestConfig(),
    all_modes: bool = False,
) -> DataFrame:
    """Add ``effective_date``, ``date_gap_days`` and ``status``. With ``all_modes``, emit one row per ``mode``."""
    days = _find_nearest_bars(requests, _prune_source(source, requests, config), config)
    joined = salted_join(requests, days, _REQUEST_DAY_KEY, "left")
    if all_modes:
        return _with_effective_date(
            joined.withColumn("mode", F.explode(F.lit(list(DATE_MODES)))),
            F.col("mode"),
            config,
        )
    return _with_effective_date(joined, F.lit(config.date_mode), config)


def join_window(
    requests: DataFrame, history: DataFrame, config: RequestConfig = RequestConfig()
) -> DataFrame:
    """Range join each request to the ``history`` rows in its window.

    ``history`` must have at most one row per symbol and date. Dates are bucketed into window-sized
    blocks, so a request joins to at most two blocks instead of its symbol's full history.
    """
    candidates = salted_join(
        requests.withColumn(
            "_block", _blocks(_window_start(config), _window_end(config), config)
        ),
        history.withColumn("_block", _block(F.col("date"), config)),
        ["symbol", "_block"],
        rows_per_task=max(_HISTORY_ROWS_PER_TASK // config.window_days, 1),
    )
    return candidates.filter(
        F.col("date").between(_window_start(config), _window_end(config))
    ).drop("_block")


def build_scenario_histories(
    requests: DataFrame, source: TableSource, config: Config = Config()
) -> DataFrame:
    """Return one row per valid request and bar in its window, with overrides applied to the effective bar."""
    source = _prune_source(source, requests, config.requests)
    valid_requests = materialize(
        salted_join(
            requests,
            _get_usable_days(requests, source, config.requests),
            _REQUEST_DAY_KEY,
        )
    )
    in_window = join_window(
        valid_requests, panel(source, config.features), config.requests
    )
    is_effective = F.col("date") == F.col("effective_date")
    overridden = _with_overrides(in_window, is_effective)
    return overridden.withColumns(
        {"is_effective": is_effective, "is_earnings_day": is_event()}
    )


def get_request_fundamentals(
    requests: DataFrame, source: TableSource, config: RequestConfig = RequestConfig()
) -> DataFrame:
    """Return the valid requests with fundamentals as of the day before their effective date."""
    source = _prune_source(source, requests, config)
    valid_days = _get_usable_days(requests, source, config)
    return salted_join(
        requests,
        with_fundamentals(valid_days, source, on="effective_date"),
        _REQUEST_DAY_KEY,
    )


def featured_requests(
    requests: DataFrame, source: TableSource, config: Config = Config()
) -> DataFrame:
    """Return every request with its resolved date and, if its ``status`` is 'ok', all 66 features.

    No event or completeness filter is applied. A regular trading day has no report features unless an
    EPS override turns it into an event.
    """
    requests = materialize(requests)
    source = _prune_source(source, requests, config.requests)
    bars = inputs.bars(source.read(DAILY_PRICES), config.features.close_column)
    days = _build_requested_days(requests, bars, config.requests)
    days = materialize(
        _with_effective_date(days, F.lit(config.requests.date_mode), config.requests)
    )

    is_valid = F.col("status") == STATUS_OK
    valid_days = _with_effective_bar(
        days.filter(is_valid),
        bars,
        inputs.reports(source.read(EARNINGS_CALENDAR)),
        config,
    )
    enriched = with_fundamentals(valid_days, source).unionByName(
        days.filter(~is_valid), allowMissingColumns=True
    )

    joined = salted_join(
        requests, enriched.drop("_history"), _REQUEST_DAY_KEY, "left"
    ).fillna("no_prices", "status")
    return with_dcf_upside(
        with_report_features(_with_overrides(joined, is_valid), config.features)
    )


def _prune_source(
    source: TableSource, requests: DataFrame, config: RequestConfig
) -> TableSource:
    """Filter ``source`` to the requested symbols, and its prices to the date blocks their windows overlap.

    Only years that overlap a request window are scanned. An old request adds its years to the scan, but
    only its own symbol's rows from those years are shuffled.
    """
    period = Period.around(
        requests, "requested_date", config.lookback_days, config.lookahead_days
    )
    request_blocks = requests.select(
        "symbol",
        _blocks(_window_start(config), _window_end(config), config).alias("_block"),
    )
    symbols = broadcast_if_small(
        request_blocks.groupBy("symbol").agg(F.collect_set("_block").alias("_blocks"))
    )
    join_condition = (F.col("symbol") == F.col("_symbol")) & F.array_contains(
        "_blocks", _block(F.col("date"), config)
    )
    prices = source.read_period(DAILY_PRICES, period)
    pruned_prices = prices.join(
        symbols.withColumnRenamed("symbol", "_symbol"), join_condition, "left_semi"
    )
    return OverlaySource(
        SymbolSubset(source, symbols.select("symbol")), {DAILY_PRICES: pruned_prices}
    )


def _window_start(config: RequestConfig) -> Column:
    return F.date_sub("requested_date", config.lookback_days)


def _window_end(config: RequestConfig) -> Column:
    return F.date_add("requested_date", config.lookahead_days)


def _block(date: Column, config: RequestConfig) -> Column:
    return F.floor(F.unix_date(date) / config.window_days)


def _blocks(start_date: Column, end_date: Column, config: RequestConfig) -> Column:
    """Explode a date range into one row per block that it overlaps."""
    return F.explode(F.sequence(_block(start_date, config), _block(end_date, config)))


def _find_nearest_bars(
    requests: DataFrame, source: TableSource, config: RequestConfig
) -> DataFrame:
    return _build_requested_days(
        requests, inputs.bars(source.read(DAILY_PRICES)), config
    ).drop("_history")


def _get_usable_days(
    requests: DataFrame, source: TableSource, config: RequestConfig
) -> DataFrame:
    resolved = _with_effective_date(
        _find_nearest_bars(requests, source, config), F.lit(config.date_mode), config
    )
    return resolved.filter(F.col("status") == STATUS_OK)


def _build_requested_days(
    requests: DataFrame, bars: DataFrame, config: RequestConfig
) -> DataFrame:
    """Return each distinct symbol and requested date with the nearest bars in its window and a ``_history`` ID.

    The window almost always covers the full feature lookback, so the date can use the symbol's shared
    history. After a long trading halt it does not, and the date gets a separate history, identified by
    the start of its window.
    """
    request_dates = (
        requests.select(*_REQUEST_DAY_KEY)
        .dropna()
        .distinct()
        .withColumn("date", F.col("requested_date"))
    )
    bar_dates = bars.select(
        "symbol",
        "date",
        F.col("date").alias("_bar"),
        *(
            F.when(F.col(name).isNotNull(), F.col("date")).alias(f"_{name}")
            for name in ("close", "volume")
        ),
    )
    # Bars have a NULL requested_date, so they sort before requests on the same date.
    window_keys = (["symbol"], ["date", "requested_date"])
    cumulative_window = (
        Window.partitionBy(*window_keys[0])
        .orderBy(*window_keys[1])
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    prev_date = lag_non_null("_bar", 1, *window_keys)
    next_date = lead_non_null("_bar", 1, *window_keys)
    # Lags are counted from the request row, so add 1 for the effective bar itself.
    lookback_start = F.least(
        F.coalesce(
            lag_non_null("_close", FEATURE_LOOKBACK_BARS + 1, *window_keys),
            F.min("_bar").over(cumulative_window),
        ),
        F.coalesce(
            lag_non_null("_volume", VOLUME_LOOKBACK_BARS + 1, *window_keys),
            F.min("_volume").over(cumulative_window),
        ),
    )
    start = _window_start(config)
    end = _window_end(config)
    timeline = bar_dates.unionByName(request_dates, allowMissingColumns=True).select(
        *_REQUEST_DAY_KEY,
        F.when(prev_date >= start, prev_date).alias("_before"),
        F.when(next_date <= end, next_date).alias("_after"),
        F.when(lookback_start < start, start)
        .otherwise(F.lit(_SHARED_HISTORY_ID).cast("date"))
        .alias("_history"),
    )
    return timeline.filter(F.col("requested_date").isNotNull())


def _with_effective_date(
    days: DataFrame, mode: Column, config: RequestConfig
) -> DataFrame:
    requested_date = F.col("requested_date")
    prev_date = F.col("_before")
    next_date = F.col("_after")
    effective_date = (
        F.when(mode == "exact", F.when(prev_date == requested_date, prev_date))
        .when(
            (mode == "nearest")
            & (
                F.datediff(next_date, requested_date)
                < F.datediff(requested_date, prev_date)
            ),
            next_date,
        )
        .otherwise(F.coalesce(prev_date, next_date))
    )
    gap_days = F.abs(F.datediff(effective_date, requested_date))
    status = (
        F.when(prev_date.isNull() & next_date.isNull(), "no_prices")
        .when(effective_date.isNull(), "date_not_found")
        .when(gap_days > config.tolerance_days, "out_of_tolerance")
        .otherwise(STATUS_OK)
    )
    resolved_cols = {
        "effective_date": effective_date,
        "date_gap_days": gap_days,
        "status": status,
    }
    return days.withColumns(resolved_cols).drop("_before", "_after")


def _with_effective_bar(
    days: DataFrame, bars: DataFrame, reports: DataFrame, config: Config
) -> DataFrame:
    """Add the effective bar's features, its stored report, and the earlier events inside the window.

    A symbol can have one history per requested date, so each bar joins only to those that overlap its block.
    """
    partition_cols = ["symbol", "_history"]
    start = _window_start(config.requests)
    days = days.withColumn("date", F.col("effective_date"))
    ranges = days.groupBy(partition_cols).agg(
        F.min(start).alias("_first"), F.max("date").alias("_last")
    )
    ranges = broadcast_if_small(
        ranges.withColumn(
            "_block", _blocks(F.col("_first"), F.col("_last"), config.requests)
        )
    )
    effective_dates = days.select(
        "symbol", "date", F.lit(True).alias("_wanted")
    ).distinct()

    joined = same_day_join(
        bars, reports.join(effective_dates, ["symbol", "date"], "full")
    )
    candidates = joined.withColumn(
        "_block", _block(F.col("date"), config.requests)
    ).join(ranges, ["symbol", "_block"])
    histories = candidates.filter(
        F.col("date").between(F.col("_first"), F.col("_last"))
    ).drop("_block")
    flagged = histories.withColumn(
        "_needed", F.when(F.col("_wanted") | is_event(), True)
    )
    bar_features = with_bar_features(
        flagged, config.features, partition_cols, at="_needed"
    )
    effective_bars = (
        with_earlier_events(bar_features, partition_cols)
        .filter("_wanted")
        .drop("_wanted", "_needed", "_first", "_last")
    )
    return mask_events_before(
        days.join(effective_bars, [*partition_cols, "date"]), start
    )


def _with_overrides(df: DataFrame, condition: Column) -> DataFrame:
    figures = {
        figure: F.coalesce(F.when(condition, F.col(f"override_{figure}")), figure)
        for figure in OVERRIDES
    }
    return df.withColumns(figures).drop(*(f"override_{figure}" for figure in OVERRIDES))
