-- uses: vendor_records
SELECT symbol, try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS bar_time,
       number['open'] AS open, number['high'] AS high, number['low'] AS low, number['close'] AS close,
       try_cast(trunc(number['volume']) AS BIGINT) AS volume
FROM vendor_records
WHERE endpoint = 'hourly' AND symbol IS NOT NULL AND is_last AND bar_time::VARCHAR = date_text
