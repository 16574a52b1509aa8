-- uses: time_split
SELECT split, count(*) AS n_events, count(DISTINCT symbol) AS n_symbols, count(DISTINCT date) AS n_dates,
       min(date) AS first_date, max(date) AS last_date, avg((target_gap_1 > 0)::INTEGER) AS up_share,
       avg(target_gap_1) AS mean_gap, stddev_samp(target_gap_1) AS std_gap
FROM time_split
GROUP BY split
