-- uses: request_features, request_scenario_history, request_fundamentals
SELECT request_id, x.effective_date,
       if(abs(eps_est) >= 1e-6, eps_est, NULL) AS eps_est, eps, if(abs(rev_est) >= 1e-6, rev_est, NULL) AS rev_est, rev,
       eps_surprise_pct, rev_surprise_pct, eps_surprise_pct_slog, rev_surprise_pct_slog,
       eps_qoq, rev_qoq, eps_yoy, rev_yoy, dcf_value, dcf_to_preclose,
       x.piotroski_score::INTEGER AS piotroski_score, x.altman_z_score
FROM request_features x JOIN request_scenario_history USING (request_id) JOIN request_fundamentals USING (request_id)
WHERE is_effective
