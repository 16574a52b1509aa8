-- uses: vendor_records
WITH live AS (
    SELECT * FROM vendor_records WHERE endpoint = 'earnings_live'
), chosen AS (
    SELECT response_id,
           list_transform(
               [['symbol', 'Symbol'], ['date', 'Date'],
                ['eps', 'Eps', 'epsActual', 'eps_actual'], ['epsEstimated', 'EpsEstimated', 'eps_estimated'],
                ['revenue', 'Revenue', 'revenueActual', 'revenue_actual'],
                ['revenueEstimated', 'RevenueEstimated', 'revenue_estimated']],
               lambda options: list_filter(options, lambda k: list_contains(sent, k))[1]
           ) AS keys
    FROM (SELECT response_id, flatten(list(json_keys(item))) AS sent FROM live GROUP BY ALL)
), typed AS (
    SELECT response_id, pos, coalesce(item ->> keys[1], symbol) AS symbol,
           try_cast(regexp_extract(item ->> keys[2], '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS DATE) AS date,
           number[keys[3]] AS eps, number[keys[4]] AS eps_est, number[keys[5]] AS rev, number[keys[6]] AS rev_est,
           fetched_at::DATE AS fetched_on
    FROM live JOIN chosen USING (response_id)
)
SELECT * FROM typed WHERE date IS NOT NULL
