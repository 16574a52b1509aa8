-- uses: surprise_cases, asof_ratings
SELECT coalesce(nullif(upper(trim(rating)), ''), 'UNRATED') AS grade, eps_pos,
       count(*) AS n_events, avg(gap) AS mean_gap, avg((gap > 0)::INTEGER) AS up_share
FROM surprise_cases JOIN asof_ratings USING (symbol, date)
GROUP BY ALL
