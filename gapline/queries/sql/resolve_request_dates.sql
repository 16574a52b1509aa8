-- uses: request_windows
WITH picked AS (
    SELECT request_id, unnest(['exact', 'on_or_before', 'nearest']) AS mode, symbol, requested_date,
           unnest([
               max(date) FILTER (date = requested_date),
               coalesce(max(date) FILTER (date <= requested_date), min(date)),
               first(date ORDER BY abs(date - requested_date), date)
           ]) AS effective_date,
           count(date) AS n_candidates
    FROM request_windows
    GROUP BY request_id, symbol, requested_date
)
SELECT * EXCLUDE (n_candidates), abs(effective_date - requested_date)::INTEGER AS date_gap_days,
       CASE WHEN n_candidates = 0 THEN 'no_prices'
            WHEN effective_date IS NULL THEN 'date_not_found'
            WHEN date_gap_days > 10 THEN 'out_of_tolerance'
            ELSE 'ok' END AS status
FROM picked
