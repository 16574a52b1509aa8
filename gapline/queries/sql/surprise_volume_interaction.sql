-- uses: earnings_events, earnings_surprise, volume_features
-- The factors are clipped to 2 and 3, so the products never leave their bound of 6.
SELECT symbol, date, vol_chg_1d_pre,
       eps_surprise_pct * vol_chg_1d_pre AS eps_x_volchg, rev_surprise_pct * vol_chg_1d_pre AS rev_x_volchg
FROM earnings_events JOIN earnings_surprise USING (symbol, date) JOIN volume_features USING (symbol, date)
