-- uses: good_csv_records
WITH dcf_versions AS (
    SELECT symbol, date, loaded_at::DATE AS dcf_version, dcf, stock_price, []::BIGINT[] AS origin FROM dcf
    UNION ALL
    SELECT field[1], field[2]::DATE, export_date, field[3]::DOUBLE, field[4]::DOUBLE, [file_id, line_no]
    FROM good_csv_records WHERE file_name = 'dcf.csv'
), rating_versions AS (
    SELECT symbol, date, loaded_at::DATE AS rating_version, rating, COLUMNS('_score$'), []::BIGINT[] AS origin
    FROM ratings
    UNION ALL
    SELECT field[1], field[2]::DATE, export_date, field[3], field[4]::INTEGER, field[5]::INTEGER, field[6]::INTEGER,
           field[7]::INTEGER, field[8]::INTEGER, field[9]::INTEGER, [file_id, line_no]
    FROM good_csv_records WHERE file_name = 'ratings.csv'
), newest_dcf AS (
    SELECT symbol, date, dcf_version,
           if(isfinite(dcf), dcf, NULL) AS dcf, if(isfinite(stock_price), stock_price, NULL) AS stock_price
    FROM dcf_versions
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY dcf_version DESC, origin DESC) = 1
), newest_rating AS (
    SELECT * EXCLUDE (origin)
    FROM rating_versions
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY rating_version DESC, origin DESC) = 1
)
SELECT * FROM newest_dcf FULL JOIN newest_rating USING (symbol, date)
