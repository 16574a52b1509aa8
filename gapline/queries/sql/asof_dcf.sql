-- uses: earnings_events, valuations
SELECT e.symbol, date, pre_close, dcf_date, dcf_value, dcf_stock_price,
       dcf_value / nullif(pre_close, 0) - 1 AS dcf_to_preclose
FROM earnings_events e ASOF LEFT JOIN valuations d ON d.symbol = e.symbol AND date > dcf_date
