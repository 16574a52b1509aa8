-- uses: vendor_records
SELECT symbol, date,
       number['open'] AS open, number['high'] AS high, number['low'] AS low, number['close'] AS close,
       number['adjClose'] AS adj_close,
       try_cast(trunc(number['volume']) AS BIGINT) AS volume,
       try_cast(trunc(number['unadjustedVolume']) AS BIGINT) AS unadj_volume,
       number['change'] AS change, number['changePercent'] AS change_percent, number['vwap'] AS vwap,
       item ->> '$.label' AS label, number['changeOverTime'] AS change_over_time
FROM vendor_records SEMI JOIN symbols USING (symbol)
WHERE endpoint = 'daily' AND date IS NOT NULL AND is_last
