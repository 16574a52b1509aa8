-- uses: earnings_events
SELECT symbol, date, pre_close,
       if(count(eps) OVER w = 4, round(sum(eps) OVER w, 9), NULL) AS eps_ttm,
       if(eps_ttm > 0, 1, 0) AS eps_ttm_pos,
       if(eps_ttm > 0 AND pre_close > 0, pre_close / eps_ttm, NULL) AS pe_pre, ln(pe_pre) AS log_pe_pre,
       if(pre_close > 0, eps_ttm / pre_close, NULL) AS earnings_yield_pre
FROM earnings_events
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
