-- uses: vendor_records
SELECT symbol, date AS report_date,
       number['epsActual'] AS eps_actual, number['epsEstimated'] AS eps_estimated, NULL::VARCHAR AS time,
       number['revenueActual'] AS revenue_actual, number['revenueEstimated'] AS revenue_estimated,
       try_cast(regexp_extract(item ->> '$.lastUpdated', '^\d{4}-\d\d-\d\d') AS DATE) AS updated_from_date,
       NULL::DATE AS fiscal_date_ending, response_id
FROM vendor_records
WHERE endpoint = 'earnings' AND symbol IS NOT NULL AND date IS NOT NULL AND is_last
