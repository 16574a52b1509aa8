-- uses: earnings_events
WITH gaps AS (
    SELECT symbol, date, next_open / pre_close - 1 AS raw_gap,
           date_trunc('quarter', date)::DATE AS quarter_start, if(raw_gap > 0, 'up', 'down') AS side
    FROM earnings_events
    WHERE pre_close > 0 AND next_open > 0 AND raw_gap <> 0
)
SELECT quarter_start, side,
       (rank() OVER (PARTITION BY quarter_start, side ORDER BY abs(raw_gap) DESC, symbol, date))::INTEGER AS gap_rank,
       symbol, name, date, raw_gap
FROM gaps LEFT JOIN symbols USING (symbol)
QUALIFY gap_rank <= 10
