-- uses: gap_targets, earnings_surprise
SELECT symbol, date, eps_surprise_pct AS s, eps_pos, target_gap_1 AS gap
FROM gap_targets JOIN earnings_surprise USING (symbol, date)
WHERE s IS NOT NULL AND gap IS NOT NULL
