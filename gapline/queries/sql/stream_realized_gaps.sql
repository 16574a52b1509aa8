-- uses: merged_bars as bars, earnings_events, numbered_bars
SELECT symbol, date AS report_date, pre_close, next_open,
       least(greatest(next_open / pre_close - 1, -0.5), 0.5) AS target_gap_1
FROM earnings_events e
WHERE pre_close > 0 AND next_open IS NOT NULL
  AND EXISTS (FROM numbered_bars b WHERE b.symbol = e.symbol AND b.t BETWEEN e.t - 1 AND e.t + 1 AND b.is_fed)
