"""Names, keys and schemas of all stored tables and raw inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gapline.features.names import KEY_METRIC_FEATURES, RATIO_FEATURES, SCORE_FEATURES

MONEY = "decimal(38,6)"


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout. ``columns`` maps names to Spark SQL types, in order.

    A ``yearly`` table is partitioned by year, which enables partition pruning for date range reads.
    ``newest_by`` orders the versions of a row in an incrementally updated table. With ``symbol_buckets``,
    files are bucketed by a hash of the symbol, so reading a few symbols skips most files.
    Each file is sorted by the key unless the table is ``streamed``, in which case tasks write rows in
    arrival order without buffering them.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str] = field(hash=False, repr=False)
    yearly: bool = False
    newest_by: tuple[str, ...] = ()
    symbol_buckets: int = 0
    streamed: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def date_column(self) -> str | None:
        """The name of the date column in the key, or ``None`` if there is none."""
        return next((name for name in self.key if self.columns[name] == "date"), None)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


SYMBOLS = Table(
    name="symbols",
    key=("symbol",),
    columns={
        "symbol": "string",
        "name": "string",
        "updated_at": "timestamp_ntz",
        "prices_loaded": "boolean",
        "earnings_loaded": "boolean",
    },
)

DAILY_PRICES = Table(
    name="daily_prices",
    key=("symbol", "date"),
    columns={
        "symbol": "string",
        "date": "date",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "adj_close": "double",
        "volume": "bigint",
        "unadj_volume": "bigint",
        "change": "double",
        "change_percent": "double",
        "vwap": "double",
        "label": "string",
        "change_over_time": "double",
        "loaded_at": "timestamp_ntz",
    },
    yearly=True,
)

EARNINGS_CALENDAR = Table(
    name="earnings_calendar",
    key=("symbol", "report_date"),
    columns={
        "symbol": "string",
        "report_date": "date",
        "eps_actual": "double",
        "eps_estimated": "double",
        "time": "string",
        "revenue_actual": "double",
        "revenue_estimated": "double",
        "updated_from_date": "date",
        "fiscal_date_ending": "date",
        "loaded_at": "timestamp_ntz",
    },
)

# The five fundamentals tables. The columns before loaded_at are the fields of a CSV export, in file order.
DCF = Table(
    name="dcf",
    key=("symbol", "date"),
    columns={
        "symbol": "string",
        "date": "date",
        "dcf": "double",
        "stock_price": "double",
        "loaded_at": "timestamp_ntz",
    },
)

RATINGS = Table(
    name="ratings",
    key=("symbol", "date"),
    columns={
        "symbol": "string",
        "date": "date",
        "rating": "string",
        "discounted_cash_flow_score": "int",
        "return_on_equity_score": "int",
        "return_on_assets_score": "int",
        "debt_to_equity_score": "int",
        "price_to_earnings_score": "int",
        "price_to_book_score": "int",
        "loaded_at": "timestamp_ntz",
    },
)

SCORES = Table(
    name="scores",
    key=("symbol",),
    columns={
        "symbol": "string",
        "reported_currency": "string",
        "altman_z_score": "double",
        "piotroski_score": "int",
        "working_capital": MONEY,
        "total_assets": MONEY,
        "retained_earnings": MONEY,
        "ebit": MONEY,
        "market_cap": MONEY,
        "total_liabilities": MONEY,
        "revenue": MONEY,
        "loaded_at": "timestamp_ntz",
    },
)

KEY_METRICS_TTM = Table(
    name="key_metrics_ttm",
    key=("symbol",),
    columns={
        "symbol": "string",
        "market_cap": MONEY,
        "enterprise_value_ttm": MONEY,
        "ev_to_sales_ttm": "double",
        "ev_to_operating_cash_flow_ttm": "double",
        "ev_to_free_cash_flow_ttm": "double",
        "ev_to_ebitda_ttm": "double",
        "net_debt_to_ebitda_ttm": "double",
        "current_ratio_ttm": "double",
        "income_quality_ttm": "double",
        "graham_number_ttm": "double",
        "graham_net_net_ttm": "double",
        "tax_burden_ttm": "double",
        "interest_burden_ttm": "double",
        "working_capital_ttm": MONEY,
        "invested_capital_ttm": MONEY,
        "return_on_assets_ttm": "double",
        "operating_return_on_assets_ttm": "double",
        "return_on_tangible_assets_ttm": "double",
        "return_on_equity_ttm": "double",
        "return_on_invested_capital_ttm": "double",
        "return_on_capital_employed_ttm": "double",
        "earnings_yield_ttm": "double",
        "free_cash_flow_yield_ttm": "double",
        "capex_to_operating_cash_flow_ttm": "double",
        "capex_to_depreciation_ttm": "double",
        "capex_to_revenue_ttm": "double",
        "sales_general_and_administrative_to_revenue_ttm": "double",
        "research_and_developement_to_revenue_ttm": "double",
        "stock_based_compensation_to_revenue_ttm": "double",
        "intangibles_to_total_assets_ttm": "double",
        "average_receivables_ttm": MONEY,
        "average_payables_ttm": MONEY,
        "average_inventory_ttm": MONEY,
        "days_of_sales_outstanding_ttm": "double",
        "days_of_payables_outstanding_ttm": "double",
        "days_of_inventory_outstanding_ttm": "double",
        "operating_cycle_ttm": "double",
        "cash_conversion_cycle_ttm": "double",
        "free_cash_flow_to_equity_ttm": MONEY,
        "free_cash_flow_to_firm_ttm": MONEY,
        "tangible_asset_value_ttm": MONEY,
        "net_current_asset_value_ttm": MONEY,
        "loaded_at": "timestamp_ntz",
    },
)

RATIOS_TTM = Table(
    name="ratios_ttm",
    key=("symbol",),
    columns={
        "symbol": "string",
        "gross_profit_margin_ttm": "double",
        "ebit_margin_ttm": "double",
        "ebitda_margin_ttm": "double",
        "operating_profit_margin_ttm": "double",
        "pretax_profit_margin_ttm": "double",
        "continuous_operations_profit_margin_ttm": "double",
        "net_profit_margin_ttm": "double",
        "bottom_line_profit_margin_ttm": "double",
        "receivables_turnover_ttm": "double",
        "payables_turnover_ttm": "double",
        "inventory_turnover_ttm": "double",
        "fixed_asset_turnover_ttm": "double",
        "asset_turnover_ttm": "double",
        "current_ratio_ttm": "double",
        "quick_ratio_ttm": "double",
        "solvency_ratio_ttm": "double",
        "cash_ratio_ttm": "double",
        "price_to_earnings_ratio_ttm": "double",
        "price_to_earnings_growth_ratio_ttm": "double",
        "forward_price_to_earnings_growth_ratio_ttm": "double",
        "price_to_book_ratio_ttm": "double",
        "price_to_sales_ratio_ttm": "double",
        "price_to_free_cash_flow_ratio_ttm": "double",
        "price_to_operating_cash_flow_ratio_ttm": "double",
        "debt_to_assets_ratio_ttm": "double",
        "debt_to_equity_ratio_ttm": "double",
        "debt_to_capital_ratio_ttm": "double",
        "long_term_debt_to_capital_ratio_ttm": "double",
        "financial_leverage_ratio_ttm": "double",
        "working_capital_turnover_ratio_ttm": "double",
        "operating_cash_flow_ratio_ttm": "double",
        "operating_cash_flow_sales_ratio_ttm": "double",
        "free_cash_flow_operating_cash_flow_ratio_ttm": "double",
        "debt_service_coverage_ratio_ttm": "double",
        "interest_coverage_ratio_ttm": "double",
        "short_term_operating_cash_flow_coverage_ratio_ttm": "double",
        "operating_cash_flow_coverage_ratio_ttm": "double",
        "capital_expenditure_coverage_ratio_ttm": "double",
        "dividend_paid_and_capex_coverage_ratio_ttm": "double",
        "dividend_payout_ratio_ttm": "double",
        "dividend_yield_ttm": "double",
        "enterprise_value_ttm": MONEY,
        "revenue_per_share_ttm": "double",
        "net_income_per_share_ttm": "double",
        "interest_debt_per_share_ttm": "double",
        "cash_per_share_ttm": "double",
        "book_value_per_share_ttm": "double",
        "tangible_book_value_per_share_ttm": "double",
        "shareholders_equity_per_share_ttm": "double",
        "operating_cash_flow_per_share_ttm": "double",
        "capex_per_share_ttm": "double",
        "free_cash_flow_per_share_ttm": "double",
        "net_income_per_ebt_ttm": "double",
        "ebt_per_ebit_ttm": "double",
        "price_to_fair_value_ttm": "double",
        "debt_to_market_cap_ttm": "double",
        "effective_tax_rate_ttm": "double",
        "enterprise_value_multiple_ttm": "double",
        "dividend_per_share_ttm": "double",
        "loaded_at": "timestamp_ntz",
    },
)

FUNDAMENTALS = (DCF, RATINGS, SCORES, KEY_METRICS_TTM, RATIOS_TTM)
STORED_TABLES = (SYMBOLS, DAILY_PRICES, EARNINGS_CALENDAR, *FUNDAMENTALS)

# Raw inputs: price bar versions, vendor API responses, CSV export lines and what-if scoring requests.
PRICE_FEED = Table(
    name="price_feed",
    key=("feed_id",),
    columns={"feed_id": "bigint", **DAILY_PRICES.columns},
)

API_RESPONSES = Table(
    name="api_responses",
    key=("response_id",),
    columns={
        "response_id": "bigint",
        "endpoint": "string",
        "symbol": "string",
        "chunk_seq": "int",
        "status": "int",
        "body": "string",
        "fetched_at": "timestamp_ntz",
    },
)

CSV_LINES = Table(
    name="csv_lines",
    key=("file_id", "line_no"),
    columns={
        "file_id": "bigint",
        "export_date": "date",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
    },
)

SCORING_REQUESTS = Table(
    name="scoring_requests",
    key=("request_id",),
    columns={
        "request_id": "bigint",
        "symbol": "string",
        "date": "date",
        "eps_actual": "double",
        "eps_est": "double",
        "rev_actual": "double",
        "rev_est": "double",
        "requested_at": "timestamp_ntz",
    },
)

RAW_TABLES = (PRICE_FEED, API_RESPONSES, CSV_LINES, SCORING_REQUESTS)


def _build_history_table(snapshot: Table, metrics: Sequence[str]) -> Table:
    columns = {"symbol": "string", "published_on": "date"} | {
        name: snapshot.columns[name] for name in metrics
    }
    return Table(
        name=f"{snapshot.name}_history", key=("symbol", "published_on"), columns=columns
    )


# Point-in-time publication data: the time of day of each report and dated versions of the three snapshots.
REPORT_TIMES = Table(
    name="report_times",
    key=("symbol", "report_date"),
    columns={"symbol": "string", "report_date": "date", "session": "string"},
)
SCORES_HISTORY = _build_history_table(SCORES, SCORE_FEATURES)
KEY_METRICS_TTM_HISTORY = _build_history_table(KEY_METRICS_TTM, KEY_METRIC_FEATURES)
RATIOS_TTM_HISTORY = _build_history_table(RATIOS_TTM, RATIO_FEATURES)

PUBLICATION_TABLES = (
    REPORT_TIMES,
    SCORES_HISTORY,
    KEY_METRICS_TTM_HISTORY,
    RATIOS_TTM_HISTORY,
)
