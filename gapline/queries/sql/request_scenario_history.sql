-- uses: request_windows, usable_requests, stored_reports
WITH overridden AS (
    SELECT request_id, date, if(isfinite(close), close, NULL) AS close, volume, date = effective_date AS is_effective,
           if(is_effective AND isfinite(w.eps_actual), w.eps_actual, r.eps) AS eps,
           if(is_effective AND isfinite(w.eps_est), w.eps_est, r.eps_est) AS eps_est,
           if(is_effective AND isfinite(w.rev_actual), w.rev_actual, r.rev) AS rev,
           if(is_effective AND isfinite(w.rev_est), w.rev_est, r.rev_est) AS rev_est
    FROM request_windows w
    JOIN usable_requests USING (request_id, symbol)
    LEFT JOIN stored_reports r USING (symbol, date)
)
SELECT *, eps IS NOT NULL AS is_earnings_day FROM overridden
