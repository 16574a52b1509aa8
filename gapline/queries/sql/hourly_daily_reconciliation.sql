-- uses: load_hourly_bars, bars
WITH days AS (
    SELECT symbol, bar_time::DATE AS date, count(*) AS n_bars,
           any_value(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
           any_value(close ORDER BY bar_time DESC) AS close, sum(volume)::DOUBLE AS volume
    FROM load_hourly_bars
    GROUP BY ALL
)
SELECT h.*, b.symbol IS NOT NULL AS has_daily_bar,
       h.close / nullif(b.close, 0) AS close_ratio, h.volume / nullif(b.volume, 0) AS volume_ratio,
       (h.high <= b.high)::INTEGER + (h.low >= b.low)::INTEGER = 2 AS inside_range
FROM days h LEFT JOIN bars b ON b.symbol = h.symbol AND b.date = h.date
