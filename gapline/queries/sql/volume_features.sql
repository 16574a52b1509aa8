-- uses: numbered_bars
WITH framed AS (
    SELECT symbol, date, lag(v) OVER w AS v1, lag(v, 2) OVER w AS v2,
           if(count(close * volume) OVER w >= 10, avg(close * volume) OVER w, NULL) AS traded,
           if(count(volume) OVER w >= 10 AND min(volume) OVER w < max(volume) OVER w,
              (lag(volume) OVER w - avg(volume) OVER w) / stddev_samp(volume) OVER w, NULL) AS vol_z_21d_pre
    FROM numbered_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, date, if(traded > -1, ln(1 + traded), NULL) AS log_dollar_vol_21d, vol_z_21d_pre,
       CASE WHEN v2 = 0 THEN 3 * sign(nullif(v1, 0)) WHEN v2 <> 0 THEN least(greatest(v1 / v2 - 1, -3), 3) END
           AS vol_chg_1d_pre
FROM framed
