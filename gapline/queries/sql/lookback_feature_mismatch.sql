-- uses: earnings_events
WITH spaced AS (
    SELECT symbol, date - lag(date) OVER w AS to_previous, date - lag(date, 4) OVER w AS to_fourth
    FROM earnings_events
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, count(*) AS n_events, count(*) FILTER (to_previous > 450) AS n_lose_previous,
       count(to_fourth) AS n_with_four, count(*) FILTER (to_fourth > 450) AS n_lose_fourth,
       max(to_fourth)::INTEGER AS needed_lookback_days
FROM spaced
GROUP BY symbol
