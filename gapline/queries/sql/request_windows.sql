-- Every distinct request with each stored bar of its window.
SELECT r.* RENAME (date AS requested_date), b.date, b.open, b.high, b.low, b.close, b.volume
FROM (SELECT DISTINCT * FROM scoring_requests) r
LEFT JOIN daily_prices b ON b.symbol = r.symbol AND b.date BETWEEN r.date - 450 AND r.date + 5
