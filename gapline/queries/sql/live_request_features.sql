-- uses: requested_live_reports as stored_reports, request_features
SELECT request_id,
       (SELECT count(*) FROM request_live_reports l WHERE l.request_id = f.request_id) AS n_live_reports,
       eps_surprise_pct, rev_surprise_pct, eps_qoq, rev_yoy, eps_ttm
FROM request_features f
WHERE symbol IN (SELECT symbol FROM vendor_calls WHERE endpoint = 'earnings_live' AND json_type(payload) = 'ARRAY')
