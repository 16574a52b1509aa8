-- uses: newest_deliveries
WITH filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS c
    FROM (SELECT symbol, date, if(isfinite(close), close, NULL) AS close FROM newest_deliveries)
), aged AS (
    SELECT *, c / nullif(lead(c) OVER w, 0) - 1 AS r, row_number() OVER w - 1 AS age
    FROM filled
    WINDOW w AS (PARTITION BY symbol ORDER BY date DESC)
)
SELECT symbol, count(*) AS n_bars, max(date) AS last_date, max(close) FILTER (age = 0) AS pre_close,
       max(c) FILTER (age = 0) / nullif(max(c) FILTER (age = 5), 0) - 1 AS ret_5d_pre,
       if(count(r) FILTER (age < 21) >= 10, stddev_samp(r) FILTER (age < 21), NULL) AS vol_21d_pre
FROM aged
GROUP BY symbol
