-- uses: lagged_returns, rolling_volatility, volume_features, average_true_range
-- uses: earnings_surprise, trailing_valuation, earnings_growth
-- The features that come from prices and reports, for every bar.
SELECT symbol, date, lagged_returns.pre_close,
       eps_surprise_pct, rev_surprise_pct, eps_surprise_pct_slog, rev_surprise_pct_slog, eps_mag, rev_mag,
       coalesce(eps_pos, 0) AS eps_pos, coalesce(rev_pos, 0) AS rev_pos,
       vol_chg_1d_pre, vol_z_21d_pre, log_dollar_vol_21d, vol_21d_pre, vol_63d_pre, atr_14_pct_pre,
       ret_1d_pre, ret_5d_pre, ret_21d_pre, ret_63d_pre,
       eps_ttm, coalesce(eps_ttm_pos, 0) AS eps_ttm_pos, pe_pre, log_pe_pre, earnings_yield_pre,
       eps_qoq, rev_qoq, eps_yoy, rev_yoy, days_since_earn,
       eps_surprise_pct * vol_chg_1d_pre AS eps_x_volchg, rev_surprise_pct * vol_chg_1d_pre AS rev_x_volchg
FROM lagged_returns
JOIN rolling_volatility USING (symbol, date)
JOIN volume_features USING (symbol, date)
JOIN average_true_range USING (symbol, date)
LEFT JOIN earnings_surprise USING (symbol, date)
LEFT JOIN trailing_valuation USING (symbol, date)
LEFT JOIN earnings_growth USING (symbol, date)
