-- uses: newest_deliveries
SELECT u.* EXCLUDE (feed_id), if(s.symbol IS NULL, 'inserted', 'updated') AS action
FROM newest_deliveries u LEFT JOIN daily_prices s ON s.symbol = u.symbol AND s.date = u.date
UNION ALL
SELECT *, 'kept' FROM daily_prices ANTI JOIN newest_deliveries USING (symbol, date)
