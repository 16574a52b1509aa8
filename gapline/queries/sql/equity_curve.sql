-- uses: strategy_positions
SELECT *, product(1 + daily_return) OVER (PARTITION BY threshold_pct ORDER BY date) AS equity
FROM (
    SELECT threshold_pct, date, count(*) AS n_events, count(*) FILTER (pos = 1) AS n_long, avg(net) AS daily_return
    FROM strategy_positions
    GROUP BY ALL
)
