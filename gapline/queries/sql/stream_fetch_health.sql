SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (status = 200) AS n_ok,
       count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (status IN (500, 502, 503, 504)) AS n_server_errors,
       count(*) FILTER (status IS NULL) AS n_broken,
       n_calls - n_ok - n_throttled - n_server_errors - n_broken AS n_refused,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM api_responses
GROUP BY endpoint, hour_start
