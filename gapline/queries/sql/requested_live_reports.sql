-- uses: request_live_reports
SELECT DISTINCT symbol, report_date AS date, eps, eps_est, rev, rev_est FROM request_live_reports
