-- uses: request_bars as bars, request_reports as reports, market_features, request_fundamentals
SELECT request_id, f.symbol, effective_date, m.* EXCLUDE (symbol, date, pre_close),
       dcf_value / nullif(pre_close, 0) - 1 AS dcf_to_preclose,
       f.* EXCLUDE (request_id, symbol, effective_date, dcf_date, dcf_value, dcf_stock_price, ratings_date)
FROM request_fundamentals f JOIN market_features m ON m.symbol = request_id AND m.date = effective_date
