-- uses: vendor_calls, typed_live_reports
WITH answers AS (
    SELECT symbol, response_id FROM vendor_calls
    WHERE endpoint = 'earnings_live' AND json_type(payload) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT request_id, l.date AS report_date, symbol, response_id, pos, l.eps, l.eps_est, l.rev, l.rev_est
FROM scoring_requests r JOIN answers USING (symbol) JOIN typed_live_reports l USING (symbol, response_id)
WHERE l.date BETWEEN r.date - 450 AND r.date + 5
QUALIFY row_number() OVER (PARTITION BY request_id, l.date ORDER BY pos DESC) = 1
