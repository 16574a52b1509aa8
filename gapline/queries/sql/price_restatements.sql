-- uses: numbered_bars, merged_bars, earnings_events
WITH versions AS (
    SELECT symbol, date, count(DISTINCT feed_id) AS n_versions FROM price_feed GROUP BY ALL
), compared AS (
    SELECT symbol, date, t, n_versions, s.close AS old_close, m.close AS new_close,
           list_where(
               ['open', 'high', 'low', 'close', 'volume'],
               [s.open IS DISTINCT FROM m.open, s.high IS DISTINCT FROM m.high, s.low IS DISTINCT FROM m.low,
                s.close IS DISTINCT FROM m.close, s.volume IS DISTINCT FROM m.volume]
           ) AS differing
    FROM numbered_bars s JOIN merged_bars m USING (symbol, date) JOIN versions USING (symbol, date)
)
SELECT b.symbol, b.date, array_to_string(differing, ',') AS changed, n_versions, old_close, new_close,
       (list_contains(differing, 'close') AND ahead.t IS NOT NULL)
       OR (list_contains(differing, 'open') AND behind.t IS NOT NULL) AS moves_target
FROM compared b
LEFT JOIN earnings_events ahead ON ahead.symbol = b.symbol AND ahead.t = b.t + 1
LEFT JOIN earnings_events behind ON behind.symbol = b.symbol AND behind.t = b.t - 1
WHERE len(differing) > 0
