-- uses: vendor_elements
WITH listed AS (
    SELECT item ->> '$.symbol' AS symbol, coalesce(nullif(item ->> '$.companyName', ''), item ->> '$.name') AS name
    FROM vendor_elements
    WHERE endpoint = 'listing' AND (item ->> '$.symbol') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY item ->> '$.symbol' ORDER BY fetched_at DESC, response_id DESC, pos DESC
    ) = 1
)
SELECT l.symbol, l.name, prices_loaded, earnings_loaded, if(s.symbol IS NULL, 'inserted', 'updated') AS action
FROM listed l LEFT JOIN symbols s ON s.symbol = l.symbol
UNION ALL
SELECT symbol, name, prices_loaded, earnings_loaded, 'kept'
FROM symbols ANTI JOIN listed USING (symbol)
