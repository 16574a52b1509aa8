-- uses: csv_records
WITH keys AS (
    SELECT export_date, file_name, file_name IN ('dcf.csv', 'ratings.csv') AS is_dated,
           coalesce(field[1], '') AS symbol, if(is_dated, coalesce(field[2], ''), '') AS date_text
    FROM csv_records
    WHERE line <> ''
)
SELECT export_date, file_name, symbol, date_text,
       if(symbol = '' OR is_dated AND date_text = '', 'empty_key', 'repeated_key') AS violation, count(*) AS n_lines
FROM keys
GROUP BY ALL
HAVING violation = 'empty_key' OR n_lines > 1
