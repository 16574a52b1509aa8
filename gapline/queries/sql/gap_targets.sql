-- uses: earnings_events
SELECT symbol, date, pre_close, next_open,
       CASE WHEN pre_close = 0 THEN 0.5 * sign(nullif(next_open, 0))
            WHEN next_open IS NOT NULL THEN least(greatest(next_open / pre_close - 1, -0.5), 0.5) END AS target_gap_1,
       (target_gap_1 > 0)::INTEGER AS direction
FROM earnings_events
WHERE pre_close IS NOT NULL
