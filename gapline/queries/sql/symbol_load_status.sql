-- uses: vendor_calls, vendor_elements
WITH expected AS (
    SELECT symbol, unnest(['daily', 'earnings']) AS endpoint FROM symbols
), dated AS (
    SELECT symbol, endpoint, count(DISTINCT date) AS n FROM vendor_elements GROUP BY ALL
), fetched AS (
    SELECT symbol, endpoint, count(*) FILTER (successes = 0) AS failed
    FROM (SELECT symbol, endpoint, chunk_seq, count(payload) AS successes FROM vendor_calls GROUP BY ALL)
    GROUP BY ALL
)
SELECT symbol, endpoint, coalesce(n, 0) AS n_rows, coalesce(failed, 0) AS failed_chunks,
       CASE WHEN n > 0 THEN 'ok' WHEN failed > 0 OR failed IS NULL THEN 'error' ELSE 'no_data' END AS status,
       status <> 'error' AS loaded
FROM expected LEFT JOIN dated USING (symbol, endpoint) LEFT JOIN fetched USING (symbol, endpoint)
