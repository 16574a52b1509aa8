WITH keys(table_name, key) AS (
    SELECT 'symbols', symbol FROM symbols
    UNION ALL SELECT 'daily_prices', date || symbol FROM daily_prices
    UNION ALL SELECT 'earnings_calendar', report_date || symbol FROM earnings_calendar
    UNION ALL SELECT 'dcf', date || symbol FROM dcf
    UNION ALL SELECT 'ratings', date || symbol FROM ratings
    UNION ALL SELECT 'scores', symbol FROM scores
    UNION ALL SELECT 'key_metrics_ttm', symbol FROM key_metrics_ttm
    UNION ALL SELECT 'ratios_ttm', symbol FROM ratios_ttm
    UNION ALL SELECT 'price_feed', feed_id::VARCHAR FROM price_feed
    UNION ALL SELECT 'api_responses', response_id::VARCHAR FROM api_responses
    UNION ALL SELECT 'csv_lines', file_id || ':' || line_no FROM csv_lines
    UNION ALL SELECT 'scoring_requests', request_id::VARCHAR FROM scoring_requests
)
SELECT table_name, count(*) AS n_rows, count(*) - count(key) AS n_missing_key,
       count(key) - count(DISTINCT key) AS n_repeated
FROM keys
GROUP BY table_name
