-- uses: resolve_request_dates
SELECT request_id, symbol, effective_date FROM resolve_request_dates WHERE mode = 'on_or_before' AND status = 'ok'
