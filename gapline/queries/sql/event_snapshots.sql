-- uses: earnings_events, snapshot_features
SELECT * FROM (SELECT symbol, date FROM earnings_events) LEFT JOIN snapshot_features USING (symbol)
