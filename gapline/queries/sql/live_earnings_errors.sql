-- uses: vendor_calls
SELECT response_id, symbol, status, fetched_at,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'call_failed'
            WHEN payload IS NULL THEN 'invalid_json'
            ELSE 'not_an_array' END AS error
FROM vendor_calls
WHERE endpoint = 'earnings_live' AND json_type(payload) IS DISTINCT FROM 'ARRAY'
