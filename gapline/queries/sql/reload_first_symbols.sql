-- uses: reload_daily_prices
SELECT symbol, (row_number() OVER (ORDER BY symbol))::INTEGER AS load_order,
       count(date) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       last(close ORDER BY date) AS last_close
FROM (SELECT symbol FROM symbols ORDER BY symbol LIMIT 100) LEFT JOIN reload_daily_prices USING (symbol)
GROUP BY symbol
