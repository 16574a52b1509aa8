-- uses: reports, numbered_bars, rolling_volatility
SELECT symbol, date AS report_date,
       CASE WHEN t IS NULL THEN 'no_bar'
            WHEN eps IS NULL THEN 'no_eps'
            WHEN pre_close IS NULL THEN 'no_pre_close'
            WHEN rev IS NULL OR (abs(eps_est) >= 1e-6 AND abs(rev_est) >= 1e-6) IS NOT TRUE THEN 'no_surprise'
            WHEN vol_21d_pre IS NULL THEN 'no_volatility'
            WHEN next_open IS NULL OR next_open = 0 AND pre_close = 0 THEN 'no_target'
            ELSE 'kept' END AS outcome
FROM reports LEFT JOIN numbered_bars USING (symbol, date) LEFT JOIN rolling_volatility USING (symbol, date)
