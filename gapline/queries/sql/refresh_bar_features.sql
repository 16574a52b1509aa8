-- uses: merged_bars as bars, numbered_bars, lagged_returns, rolling_volatility, volume_features, average_true_range
WITH RECURSIVE touched AS (
    SELECT symbol, t FROM numbered_bars WHERE is_fed
    UNION
    SELECT b.symbol, b.t FROM touched p JOIN numbered_bars b ON b.symbol = p.symbol AND b.t = p.t + 1
    WHERE b.close IS NULL
), reached AS (
    SELECT b.symbol, b.date, b.is_fed
    FROM numbered_bars b ASOF JOIN touched p ON b.symbol = p.symbol AND b.t >= p.t
    WHERE b.t - p.t <= 64
)
SELECT symbol, date, is_fed, pre_close, ret_63d_pre, vol_21d_pre, vol_63d_pre, vol_z_21d_pre, atr_14_pct_pre
FROM reached
JOIN lagged_returns USING (symbol, date)
JOIN rolling_volatility USING (symbol, date)
JOIN volume_features USING (symbol, date)
JOIN average_true_range USING (symbol, date)
