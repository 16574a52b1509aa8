-- uses: vendor_calls
SELECT symbol, chunk_seq,
       make_date(1980 + 10 * chunk_seq, 1, 1) AS from_date,
       make_date(least(1989 + 10 * chunk_seq, 2025), 12, 31) AS to_date,
       count(response_id) AS n_attempts, last(status ORDER BY fetched_at, response_id) AS last_status
FROM (SELECT symbol, 'daily' AS endpoint, unnest([0, 1, 2, 3, 4]) AS chunk_seq FROM symbols)
LEFT JOIN vendor_calls USING (symbol, endpoint, chunk_seq)
GROUP BY symbol, chunk_seq
HAVING count(payload) = 0
