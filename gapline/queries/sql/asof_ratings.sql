-- uses: earnings_events
SELECT e.symbol, e.date, r.date AS ratings_date, r.* EXCLUDE (symbol, date, loaded_at)
FROM earnings_events e ASOF LEFT JOIN ratings r ON r.symbol = e.symbol AND e.date > r.date
