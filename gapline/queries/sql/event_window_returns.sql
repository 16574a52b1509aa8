-- uses: earnings_events, numbered_bars
WITH steps AS (
    SELECT symbol, t, pre_close, ['miss', 'meet', 'beat'][2 + sign(eps - eps_est)] AS outcome,
           unnest(range(-5, 21))::INTEGER AS bar_offset
    FROM earnings_events
    WHERE abs(eps_est) >= 1e-6 AND pre_close > 0
)
SELECT outcome, bar_offset, count(*) AS n_events, avg(close / e.pre_close - 1) AS mean_return,
       avg((close / e.pre_close > 1)::INTEGER) AS up_share
FROM steps e JOIN numbered_bars b ON b.symbol = e.symbol AND b.t = e.t + bar_offset
WHERE close > 0
GROUP BY ALL
