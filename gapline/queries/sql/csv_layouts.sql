-- The fields of each export file are the columns of its table before loaded_at.
SELECT table_name || '.csv' AS file_name, ordinal_position AS field_no, column_name, data_type,
       count(*) OVER (PARTITION BY table_name) AS n_fields
FROM information_schema.columns
WHERE table_name IN ('dcf', 'ratings', 'scores', 'key_metrics_ttm', 'ratios_ttm') AND column_name <> 'loaded_at'
