-- uses: surprise_cases
WITH runs AS (
    SELECT *, sum(1 - eps_pos) OVER (PARTITION BY symbol ORDER BY date) AS misses_so_far FROM surprise_cases
)
SELECT symbol, count(*) AS n_events, avg(eps_pos) AS beat_share, avg(abs(gap)) AS mean_abs_gap,
       max(streak)::BIGINT AS longest_beat_streak,
       if(max(s) - min(s) >= 1e-6, regr_slope(gap, s), NULL) AS gap_per_surprise
FROM (SELECT *, sum(eps_pos) OVER (PARTITION BY symbol, misses_so_far) AS streak FROM runs)
GROUP BY symbol
