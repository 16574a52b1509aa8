-- uses: baseline_predictions
WITH placed AS (
    SELECT *, (p >= threshold_pct / 100)::INTEGER AS pos
    FROM (SELECT *, unnest([45, 50, 55, 60]) AS threshold_pct FROM baseline_predictions)
    WHERE model = 'eps' AND split = 'bt'
)
SELECT threshold_pct, symbol, date, p, pos,
       pos <> lag(pos, 1, 0) OVER (PARTITION BY threshold_pct, symbol ORDER BY date) AS traded,
       if(pos = 1, y, 0) AS gross, gross - if(traded, 0.001, 0) AS net
FROM placed
