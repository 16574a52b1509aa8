-- uses: good_csv_records
WITH stored(table_name, n_stored) AS (
    SELECT 'dcf', count(*) FROM dcf
    UNION ALL SELECT 'ratings', count(*) FROM ratings
    UNION ALL SELECT 'scores', count(*) FROM scores
    UNION ALL SELECT 'key_metrics_ttm', count(*) FROM key_metrics_ttm
    UNION ALL SELECT 'ratios_ttm', count(*) FROM ratios_ttm
), expected AS (
    SELECT *, table_name || '.csv' AS file_name
    FROM (SELECT DISTINCT export_date, unnest((SELECT list(table_name) FROM stored)) AS table_name FROM csv_lines)
), landed AS (
    SELECT export_date, file_name, count(*) FILTER (line_no <> 1) AS n FROM csv_lines GROUP BY ALL
), good AS (
    SELECT export_date, file_name, count(*) AS n_good,
           count(DISTINCT field[1:if(file_name IN ('dcf.csv', 'ratings.csv'), 2, 1)]) AS n_keys
    FROM good_csv_records
    GROUP BY ALL
), counted AS (
    SELECT export_date, table_name, n IS NOT NULL AS file_present, coalesce(n, 0) AS n_lines,
           n_lines - coalesce(n_good, 0) AS n_bad, coalesce(n_good - n_keys, 0) AS n_repeated
    FROM expected LEFT JOIN landed USING (export_date, file_name) LEFT JOIN good USING (export_date, file_name)
), judged AS (
    SELECT *, bool_and(file_present AND n_bad + n_repeated = 0) OVER (PARTITION BY export_date) AS accepted
    FROM counted
)
SELECT judged.*,
       coalesce(
           arg_max(n_lines, export_date) FILTER (accepted) OVER (PARTITION BY table_name ORDER BY export_date),
           n_stored
       ) AS rows_after
FROM judged JOIN stored USING (table_name)
