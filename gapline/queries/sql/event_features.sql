-- uses: earnings_events, market_features, asof_dcf, asof_ratings, event_snapshots
SELECT symbol, date, e.pre_close, open, close, m.* EXCLUDE (symbol, date, pre_close), dcf_to_preclose,
       r.* EXCLUDE (symbol, date, ratings_date, rating), s.* EXCLUDE (symbol, date)
FROM earnings_events e
JOIN market_features m USING (symbol, date)
JOIN asof_dcf USING (symbol, date)
JOIN asof_ratings r USING (symbol, date)
JOIN event_snapshots s USING (symbol, date)
WHERE e.pre_close IS NOT NULL
