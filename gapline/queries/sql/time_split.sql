-- uses: gap_targets, earnings_surprise, rolling_volatility
WITH complete AS (
    SELECT symbol, date, eps_surprise_pct, rev_surprise_pct, vol_21d_pre, target_gap_1,
           dense_rank() OVER (ORDER BY date) - 1 AS i, count(DISTINCT date) OVER () AS n
    FROM gap_targets JOIN earnings_surprise USING (symbol, date) JOIN rolling_volatility USING (symbol, date)
    WHERE eps_surprise_pct + rev_surprise_pct + vol_21d_pre + target_gap_1 IS NOT NULL
)
SELECT * EXCLUDE (i, n), CASE WHEN i <= n * 6 // 10 THEN 'train' WHEN i <= n * 8 // 10 THEN 'bt' ELSE 'fw' END AS split
FROM complete
