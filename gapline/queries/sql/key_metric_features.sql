WITH picked AS (
    SELECT symbol, enterprise_value_ttm, net_debt_to_ebitda_ttm, current_ratio_ttm, return_on_assets_ttm,
           return_on_equity_ttm, earnings_yield_ttm, free_cash_flow_yield_ttm, capex_to_revenue_ttm,
           working_capital_ttm
    FROM key_metrics_ttm
)
SELECT symbol, if(isfinite(COLUMNS(* EXCLUDE symbol)::DOUBLE), COLUMNS(* EXCLUDE symbol)::DOUBLE, NULL) FROM picked
