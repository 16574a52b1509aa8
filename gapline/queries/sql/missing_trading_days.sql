-- uses: numbered_bars
WITH holes AS (
    SELECT symbol, pre_date AS bar_before, b.date AS bar_after, min(m.date) AS first_missing, count(*) AS n_missing
    FROM numbered_bars b JOIN (SELECT DISTINCT date FROM daily_prices) m ON m.date > pre_date AND m.date < b.date
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM earnings_calendar e
        WHERE e.symbol = holes.symbol AND report_date > bar_before AND report_date < bar_after) AS n_reports
FROM holes
