WITH picked AS (
    SELECT symbol, gross_profit_margin_ttm, ebit_margin_ttm, ebitda_margin_ttm, operating_profit_margin_ttm,
           net_profit_margin_ttm, debt_to_equity_ratio_ttm, price_to_earnings_ratio_ttm, price_to_book_ratio_ttm,
           price_to_sales_ratio_ttm, dividend_yield_ttm, enterprise_value_multiple_ttm, effective_tax_rate_ttm
    FROM ratios_ttm
)
SELECT symbol, if(isfinite(COLUMNS(* EXCLUDE symbol)::DOUBLE), COLUMNS(* EXCLUDE symbol)::DOUBLE, NULL) FROM picked
