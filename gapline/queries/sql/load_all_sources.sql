-- uses: load_fundamentals, good_csv_records, load_symbols, vendor_elements
WITH newest AS (
    SELECT max(export_date) AS export_date FROM load_fundamentals WHERE accepted
), stored(table_name, symbol, date) AS (
    SELECT 'dcf', symbol, date FROM dcf
    UNION ALL SELECT 'ratings', symbol, date FROM ratings
    UNION ALL SELECT 'scores', symbol, NULL FROM scores
    UNION ALL SELECT 'key_metrics_ttm', symbol, NULL FROM key_metrics_ttm
    UNION ALL SELECT 'ratios_ttm', symbol, NULL FROM ratios_ttm
), keys AS (
    SELECT * FROM stored WHERE (SELECT export_date FROM newest) IS NULL
    UNION ALL
    SELECT replace(file_name, '.csv', ''), field[1], if(file_name IN ('dcf.csv', 'ratings.csv'), field[2], NULL)::DATE
    FROM good_csv_records SEMI JOIN newest USING (export_date)
    UNION ALL
    SELECT 'symbols', symbol, NULL FROM load_symbols
    UNION ALL
    SELECT DISTINCT if(endpoint = 'daily', 'daily_prices', 'earnings_calendar'), symbol, date
    FROM vendor_elements SEMI JOIN load_symbols USING (symbol)
    WHERE endpoint IN ('daily', 'earnings') AND date IS NOT NULL
)
SELECT table_name, count(symbol) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       min(date) AS first_date, max(date) AS last_date
FROM unnest([
    'symbols', 'daily_prices', 'earnings_calendar', 'dcf', 'ratings', 'scores', 'key_metrics_ttm', 'ratios_ttm'
]) t(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
