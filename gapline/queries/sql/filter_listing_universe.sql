-- uses: vendor_elements
WITH entries AS (
    SELECT unnest(['home_stocks', 'ostrelau', 'inactive']) AS universe, response_id, pos,
           item ->> '$.symbol' AS symbol, item ->> '$.exchange' AS exchange, item ->> '$.type' AS security_type,
           coalesce((item -> '$.isActivelyTrading')::VARCHAR = 'true', false) AS active,
           item ->> '$.exchangeShortName' AS short_name
    FROM vendor_elements
    WHERE endpoint = 'listing' AND is_object
)
SELECT * EXCLUDE (short_name)
FROM entries
WHERE CASE universe
      WHEN 'ostrelau' THEN lower(exchange) = 'börse ostrelau'
      WHEN 'inactive' THEN NOT active
      ELSE lower(exchange) = 'norvale stock exchange' AND lower(short_name) = 'nvsx'
           AND lower(security_type) = 'stock' AND active END
