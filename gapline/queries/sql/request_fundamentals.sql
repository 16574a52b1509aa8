-- uses: usable_requests, valuations, snapshot_features
SELECT u.*, dcf_date, dcf_value, dcf_stock_price, r.date AS ratings_date,
       r.* EXCLUDE (symbol, date, rating, loaded_at), s.* EXCLUDE (symbol)
FROM usable_requests u
ASOF LEFT JOIN valuations d ON d.symbol = u.symbol AND effective_date > dcf_date
ASOF LEFT JOIN ratings r ON r.symbol = u.symbol AND effective_date > r.date
LEFT JOIN snapshot_features s ON s.symbol = u.symbol
