-- uses: valuations
SELECT s.symbol, name, dcf_date, dcf_value, dcf_stock_price,
       r.date AS ratings_date, r.* EXCLUDE (symbol, date, loaded_at)
FROM (SELECT *, DATE '2024-12-31' AS cutoff FROM symbols) s
ASOF LEFT JOIN valuations d ON d.symbol = s.symbol AND cutoff >= dcf_date
ASOF LEFT JOIN ratings r ON r.symbol = s.symbol AND cutoff >= r.date
