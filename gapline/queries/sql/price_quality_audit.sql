-- uses: numbered_bars
WITH runs AS (
    SELECT *, t - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS run FROM numbered_bars
)
SELECT symbol, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
       count(*) - count(open + high + low + close + volume) AS n_missing,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS n_nonpositive,
       count(*) FILTER (high < low) AS n_inverted,
       count(*) FILTER (volume = 0) AS n_zero_volume,
       count(*) FILTER (close > 0 AND pre_close > 0 AND (close > 1.5 * pre_close OR close < pre_close / 2)) AS n_jumps,
       max(run_length) AS longest_flat_run
FROM (SELECT *, count(close) OVER (PARTITION BY symbol, close, run) AS run_length FROM runs)
GROUP BY symbol
