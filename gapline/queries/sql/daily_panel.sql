-- uses: bars, reports, earnings_growth
SELECT bars.*, eps, eps_est, rev, rev_est, eps IS NOT NULL AS is_earnings_day, days_since_earn
FROM bars LEFT JOIN reports USING (symbol, date) LEFT JOIN earnings_growth USING (symbol, date)
