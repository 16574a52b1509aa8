-- uses: typed_live_reports, stored_reports as calendar_reports
WITH live AS (
    SELECT l.symbol, date, eps, eps_est, rev, rev_est
    FROM typed_live_reports l JOIN api_responses USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY l.symbol, date ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT * FROM live
UNION ALL
SELECT * FROM calendar_reports ANTI JOIN live USING (symbol, date)
