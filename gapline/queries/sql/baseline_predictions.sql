-- uses: time_split
SELECT symbol, date, split, target_gap_1 AS y, unnest(['eps', 'rev', 'flat']) AS model,
       unnest([0.5 + eps_surprise_pct / 4, 0.5 + rev_surprise_pct / 4, 0.5]) AS p,
       unnest([0.1 * eps_surprise_pct, 0.5 * rev_surprise_pct, 0]) AS predicted
FROM time_split
