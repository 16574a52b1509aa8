SELECT symbol, date AS dcf_date, if(isfinite(dcf), dcf, NULL) AS dcf_value,
       if(isfinite(stock_price), stock_price, NULL) AS dcf_stock_price, loaded_at
FROM dcf
