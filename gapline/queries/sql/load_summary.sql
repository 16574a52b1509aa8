-- uses: symbol_load_status
SELECT endpoint, status, count(symbol) AS n_symbols, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
       count(*) FILTER (failed_chunks > 0) AS n_with_failed_chunks,
       count(*) FILTER (
           loaded <> coalesce(if(endpoint = 'daily', prices_loaded, earnings_loaded), false)
       ) AS n_flag_changes
FROM (SELECT endpoint, unnest(['ok', 'no_data', 'error']) AS status FROM unnest(['daily', 'earnings']) t(endpoint))
LEFT JOIN symbol_load_status USING (endpoint, status)
LEFT JOIN symbols USING (symbol)
GROUP BY endpoint, status
