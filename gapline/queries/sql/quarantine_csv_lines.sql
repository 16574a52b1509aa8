-- uses: csv_records, csv_layouts
WITH faults AS (
    SELECT *, field[field_no] AS text,
           CASE WHEN len(field) <> n_fields THEN 1
                WHEN text IS NULL THEN CASE WHEN column_name IN ('symbol', 'date') THEN 3 END
                WHEN data_type = 'VARCHAR' THEN NULL
                WHEN data_type = 'DATE' AND try_cast(text AS DATE)::VARCHAR = text AND length(text) = 10 THEN NULL
                WHEN data_type = 'INTEGER' AND regexp_full_match(text, '\s*[+-]?\d+\s*')
                     AND try_cast(text AS INTEGER) IS NOT NULL THEN NULL
                WHEN data_type = 'DOUBLE'
                     AND (isfinite(try_cast(text AS DOUBLE)) OR text IN ('NaN', 'Infinity', '-Infinity')) THEN NULL
                WHEN data_type LIKE 'DECIMAL%' AND try_cast(text AS DECIMAL(38, 6)) IS NOT NULL THEN NULL
                ELSE 2 END AS fault
    FROM csv_records JOIN csv_layouts USING (file_name)
)
SELECT file_id, line_no, export_date, file_name, ['field_count', 'bad_value', 'empty_key'][fault] AS reason,
       if(fault > 1, column_name, NULL) AS column_name, line
FROM faults
WHERE fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY fault, field_no) = 1
