-- uses: surprise_cases
SELECT decile::INTEGER AS decile, count(*) AS n_events, min(s) AS min_surprise, max(s) AS max_surprise,
       avg(gap) AS mean_gap, median(gap) AS median_gap, avg((gap > 0)::INTEGER) AS up_share
FROM (SELECT *, 1 + 10 * (rank() OVER (ORDER BY round(s, 9)) - 1) // count(*) OVER () AS decile FROM surprise_cases)
GROUP BY ALL
