-- uses: good_csv_records
SELECT file_id, line_no, export_date, field[1] AS symbol, field[2] AS reported_currency,
       field[3]::DOUBLE AS altman_z_score, field[4]::INTEGER AS piotroski_score,
       field[5]::DECIMAL(38, 6) AS working_capital, field[6]::DECIMAL(38, 6) AS total_assets,
       field[7]::DECIMAL(38, 6) AS retained_earnings, field[8]::DECIMAL(38, 6) AS ebit,
       field[9]::DECIMAL(38, 6) AS market_cap, field[10]::DECIMAL(38, 6) AS total_liabilities,
       field[11]::DECIMAL(38, 6) AS revenue
FROM good_csv_records
WHERE file_name = 'scores.csv'
