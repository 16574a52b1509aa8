-- uses: request_scenario_history
SELECT request_id AS symbol, date, eps, eps_est, rev, rev_est FROM request_scenario_history
