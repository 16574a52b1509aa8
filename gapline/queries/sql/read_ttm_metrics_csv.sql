-- uses: good_csv_records, csv_layouts
WITH cells AS (
    SELECT file_id, line_no, column_name AS metric, export_date, file_name, field[1] AS symbol,
           if(data_type = 'DOUBLE', field[field_no]::DOUBLE, field[field_no]::DECIMAL(38, 6)::DOUBLE) AS value
    FROM good_csv_records JOIN csv_layouts USING (file_name)
    WHERE file_name IN ('key_metrics_ttm.csv', 'ratios_ttm.csv') AND field_no > 1
)
SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM cells
