SELECT symbol, report_date AS date,
       if(isfinite(eps_actual), eps_actual, NULL) AS eps,
       if(isfinite(eps_estimated), eps_estimated, NULL) AS eps_est,
       if(isfinite(revenue_actual), revenue_actual, NULL) AS rev,
       if(isfinite(revenue_estimated), revenue_estimated, NULL) AS rev_est
FROM earnings_calendar
