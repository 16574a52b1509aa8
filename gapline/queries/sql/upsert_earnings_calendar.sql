-- uses: reload_earnings_calendar
SELECT u.*, if(s.symbol IS NULL, 'inserted', 'updated') AS action
FROM reload_earnings_calendar u
LEFT JOIN earnings_calendar s ON s.symbol = u.symbol AND s.report_date = u.report_date
UNION ALL
SELECT * EXCLUDE (loaded_at), 'kept'
FROM earnings_calendar ANTI JOIN reload_earnings_calendar USING (symbol, report_date)
