"""Column names of the labels and the 66 features, in model input order."""

TARGET_KEY = "gap_1"
TARGET = f"target_{TARGET_KEY}"
DIRECTION = "direction"

SURPRISE_FEATURES = (
    "eps_surprise_pct",
    "rev_surprise_pct",
    "eps_surprise_pct_slog",
    "rev_surprise_pct_slog",
    "eps_mag",
    "rev_mag",
    "eps_pos",
    "rev_pos",
)
BAR_FEATURES = (
    "vol_chg_1d_pre",
    "vol_z_21d_pre",
    "log_dollar_vol_21d",
    "vol_21d_pre",
    "vol_63d_pre",
    "atr_14_pct_pre",
    "ret_1d_pre",
    "ret_5d_pre",
    "ret_21d_pre",
    "ret_63d_pre",
)
VALUATION_FEATURES = (
    "eps_ttm",
    "eps_ttm_pos",
    "pe_pre",
    "log_pe_pre",
    "earnings_yield_pre",
)
GROWTH_FEATURES = ("eps_qoq", "rev_qoq", "eps_yoy", "rev_yoy")
INTERACTION_FEATURES = ("eps_x_volchg", "rev_x_volchg")
RATING_FEATURES = (
    "discounted_cash_flow_score",
    "return_on_equity_score",
    "return_on_assets_score",
    "debt_to_equity_score",
    "price_to_earnings_score",
    "price_to_book_score",
)
SCORE_FEATURES = (
    "altman_z_score",
    "piotroski_score",
    "market_cap",
    "total_liabilities",
    "working_capital",
    "total_assets",
    "retained_earnings",
    "ebit",
)
KEY_METRIC_FEATURES = (
    "enterprise_value_ttm",
    "net_debt_to_ebitda_ttm",
    "current_ratio_ttm",
    "return_on_assets_ttm",
    "return_on_equity_ttm",
    "earnings_yield_ttm",
    "free_cash_flow_yield_ttm",
    "capex_to_revenue_ttm",
    "working_capital_ttm",
)
RATIO_FEATURES = (
    "gross_profit_margin_ttm",
    "ebit_margin_ttm",
    "ebitda_margin_ttm",
    "operating_profit_margin_ttm",
    "net_profit_margin_ttm",
    "debt_to_equity_ratio_ttm",
    "price_to_earnings_ratio_ttm",
    "price_to_book_ratio_ttm",
    "price_to_sales_ratio_ttm",
    "dividend_yield_ttm",
    "enterprise_value_multiple_ttm",
    "effective_tax_rate_ttm",
)

DATED_FEATURES = (
    *SURPRISE_FEATURES,
    *BAR_FEATURES,
    *VALUATION_FEATURES,
    *GROWTH_FEATURES,
    "days_since_earn",
    *INTERACTION_FEATURES,
    "dcf_to_preclose",
    *RATING_FEATURES,
)
SNAPSHOT_FEATURES = (*SCORE_FEATURES, *KEY_METRIC_FEATURES, *RATIO_FEATURES)
FEATURES = (*DATED_FEATURES, *SNAPSHOT_FEATURES)

# Features grouped by their input data. Interaction features depend on both reports and prices.
FEATURE_GROUPS = {
    "surprise": (*SURPRISE_FEATURES, *INTERACTION_FEATURES),
    "market": (*BAR_FEATURES, *INTERACTION_FEATURES),
    "report_history": (*VALUATION_FEATURES, *GROWTH_FEATURES, "days_since_earn"),
    "dcf_and_ratings": ("dcf_to_preclose", *RATING_FEATURES),
    "snapshots": SNAPSHOT_FEATURES,
}
