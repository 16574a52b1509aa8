-- uses: numbered_bars
SELECT symbol, date,
       if(count(r) OVER w21 >= 10, stddev_samp(r) OVER w21, NULL) AS vol_21d_pre,
       if(count(r) OVER w63 >= 20, stddev_samp(r) OVER w63, NULL) AS vol_63d_pre
FROM (SELECT *, c / nullif(lag(c) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r FROM numbered_bars)
WINDOW w21 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING),
       w63 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 63 PRECEDING AND 1 PRECEDING)
