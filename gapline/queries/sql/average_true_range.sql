-- uses: numbered_bars
SELECT symbol, date, true_range,
       if(count(true_range) OVER w >= 10, avg(true_range) OVER w, NULL) AS atr_14_pre,
       if(abs(pre_close) >= 1e-6, atr_14_pre / pre_close, NULL) AS atr_14_pct_pre
FROM (
    SELECT *, greatest(abs(high - low), abs(high - pre_close), abs(low - pre_close)) AS true_range FROM numbered_bars
)
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
