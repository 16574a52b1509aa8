-- uses: surprise_cases
SELECT eps_pos, count(*) AS n_events, avg(gap) AS mean_gap, avg((gap > 0)::INTEGER) AS up_share
FROM surprise_cases
GROUP BY ALL
