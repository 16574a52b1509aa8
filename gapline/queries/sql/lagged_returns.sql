-- uses: numbered_bars
SELECT symbol, date, pre_close, lag(open) OVER w AS pre_open,
       lag(c) OVER w / nullif(lag(c, 2) OVER w, 0) - 1 AS ret_1d_pre,
       lag(c) OVER w / nullif(lag(c, 6) OVER w, 0) - 1 AS ret_5d_pre,
       lag(c) OVER w / nullif(lag(c, 22) OVER w, 0) - 1 AS ret_21d_pre,
       lag(c) OVER w / nullif(lag(c, 64) OVER w, 0) - 1 AS ret_63d_pre
FROM numbered_bars
WINDOW w AS (PARTITION BY symbol ORDER BY date)
