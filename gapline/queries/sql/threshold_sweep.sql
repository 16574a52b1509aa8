-- uses: equity_curve
SELECT *, row_number() OVER (ORDER BY round(sharpe, 9) DESC NULLS LAST, threshold_pct) = 1 AS is_best
FROM (
    SELECT threshold_pct, count(*) AS n_days, avg(daily_return) AS daily_mean, stddev_samp(daily_return) AS daily_vol,
           daily_mean / (daily_vol + 1e-12) * sqrt(252) AS sharpe, arg_max(equity, date) - 1 AS tot_ret
    FROM equity_curve
    GROUP BY threshold_pct
)
