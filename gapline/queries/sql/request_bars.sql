-- uses: request_windows, usable_requests
-- Each usable request's window as a price history of its own, with the request in the role of the symbol.
SELECT request_id AS symbol, date,
       if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close, volume
FROM request_windows SEMI JOIN usable_requests USING (request_id)
