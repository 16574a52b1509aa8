-- uses: bars
-- Each bar with its position t, its neighbours, and its close c and volume v with gaps filled.
SELECT *, row_number() OVER w AS t,
       lag(date) OVER w AS pre_date, lag(close) OVER w AS pre_close, lead(open) OVER w AS next_open,
       last_value(close IGNORE NULLS) OVER w AS c, last_value(volume IGNORE NULLS) OVER w AS v
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY date)
