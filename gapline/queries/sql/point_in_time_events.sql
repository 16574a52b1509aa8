-- uses: bars, stored_reports
WITH released AS (
    SELECT r.symbol, r.date AS report_date,
           if(lower(trim(t.session, ' ')) IN ('bmo', 'amc'), lower(trim(t.session, ' ')), 'unknown') AS session
    FROM stored_reports r LEFT JOIN report_times t ON t.symbol = r.symbol AND t.report_date = r.date
    WHERE r.eps IS NOT NULL
),
priced AS (
    SELECT r.*, c.date AS cutoff_date, n.date AS reaction_date, c.close AS pre_close, n.open AS next_open,
           CASE WHEN pre_close = 0 THEN 0.5 * sign(nullif(next_open, 0))
                WHEN next_open + pre_close IS NOT NULL THEN least(greatest(next_open / pre_close - 1, -0.5), 0.5)
           END AS release_gap
    FROM released r
    ASOF LEFT JOIN bars c ON c.symbol = r.symbol AND r.report_date - (r.session <> 'amc')::INTEGER >= c.date
    ASOF LEFT JOIN bars n ON n.symbol = r.symbol AND r.report_date + (r.session <> 'bmo')::INTEGER <= n.date
),
versions AS (
    SELECT p, s.published_on AS scores_date, k.published_on AS key_metrics_date, x.published_on AS ratios_date,
           altman_z_score, piotroski_score, market_cap, total_liabilities, working_capital, total_assets,
           retained_earnings, ebit, enterprise_value_ttm, net_debt_to_ebitda_ttm, current_ratio_ttm,
           return_on_assets_ttm, return_on_equity_ttm, earnings_yield_ttm, free_cash_flow_yield_ttm,
           capex_to_revenue_ttm, working_capital_ttm, gross_profit_margin_ttm, ebit_margin_ttm, ebitda_margin_ttm,
           operating_profit_margin_ttm, net_profit_margin_ttm, debt_to_equity_ratio_ttm, price_to_earnings_ratio_ttm,
           price_to_book_ratio_ttm, price_to_sales_ratio_ttm, dividend_yield_ttm, enterprise_value_multiple_ttm,
           effective_tax_rate_ttm
    FROM priced p
    ASOF LEFT JOIN scores_history s ON s.symbol = p.symbol AND p.cutoff_date >= s.published_on
    ASOF LEFT JOIN key_metrics_ttm_history k ON k.symbol = p.symbol AND p.cutoff_date >= k.published_on
    ASOF LEFT JOIN ratios_ttm_history x ON x.symbol = p.symbol AND p.cutoff_date >= x.published_on
)
SELECT unnest(p), scores_date, key_metrics_date, ratios_date,
       if(isfinite(COLUMNS(* EXCLUDE (p, scores_date, key_metrics_date, ratios_date))::DOUBLE),
          COLUMNS(* EXCLUDE (p, scores_date, key_metrics_date, ratios_date))::DOUBLE, NULL)
FROM versions
