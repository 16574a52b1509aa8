-- uses: earnings_events
WITH compared AS (
    SELECT symbol, date, (date - lag(date) OVER w)::INTEGER AS days_since_earn,
           [[eps, lag(eps) OVER w], [rev, lag(rev) OVER w], [eps, lag(eps, 4) OVER w], [rev, lag(rev, 4) OVER w]]
               AS pairs
    FROM earnings_events
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), grown AS (
    SELECT *,
           list_transform(
               pairs, lambda p: if(abs(p[2]) >= 1e-6, sign(p[1] - p[2]) * least(abs((p[1] - p[2]) / p[2]), 2), NULL)
           ) AS growth
    FROM compared
)
SELECT symbol, date, days_since_earn,
       growth[1] AS eps_qoq, growth[2] AS rev_qoq, growth[3] AS eps_yoy, growth[4] AS rev_yoy
FROM grown
