WITH picked AS (
    SELECT symbol, altman_z_score, piotroski_score, market_cap, total_liabilities, working_capital, total_assets,
           retained_earnings, ebit
    FROM scores
)
SELECT symbol, if(isfinite(COLUMNS(* EXCLUDE symbol)::DOUBLE), COLUMNS(* EXCLUDE symbol)::DOUBLE, NULL) FROM picked
