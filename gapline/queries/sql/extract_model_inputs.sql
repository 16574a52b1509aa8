-- uses: bars, reports, valuations, score_features, key_metric_features, ratio_features
WITH extracts(table_name, symbol, record) AS (
    SELECT 'daily_prices', symbol, to_json(t) FROM bars t
    UNION ALL SELECT 'earnings_calendar', symbol, to_json(t) FROM reports t
    UNION ALL SELECT 'dcf', symbol, to_json(t) FROM valuations t
    UNION ALL SELECT 'ratings', symbol, to_json(t) FROM (SELECT * RENAME (date AS ratings_date) FROM ratings) t
    UNION ALL SELECT 'scores', symbol, to_json(t) FROM score_features t
    UNION ALL SELECT 'key_metrics_ttm', symbol, to_json(t) FROM key_metric_features t
    UNION ALL SELECT 'ratios_ttm', symbol, to_json(t) FROM ratio_features t
), cells AS (
    SELECT *, record ->> column_name AS value FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM extracts)
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(DISTINCT symbol) FILTER (value IS NOT NULL) AS n_symbols
FROM cells
GROUP BY ALL
