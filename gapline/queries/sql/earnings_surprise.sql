-- uses: reports
SELECT symbol, date,
       if(abs(eps_est) >= 1e-6, eps - eps_est, NULL) AS eps_surprise,
       sign(eps_surprise) * least(abs(eps_surprise / eps_est), 2) AS eps_surprise_pct,
       sign(eps_surprise) * ln(1 + abs(eps_surprise_pct)) AS eps_surprise_pct_slog,
       abs(eps_surprise_pct) AS eps_mag, if(eps_surprise_pct > 0, 1, 0) AS eps_pos,
       if(abs(rev_est) >= 1e-6, rev - rev_est, NULL) AS rev_surprise,
       sign(rev_surprise) * least(abs(rev_surprise / rev_est), 2) AS rev_surprise_pct,
       sign(rev_surprise) * ln(1 + abs(rev_surprise_pct)) AS rev_surprise_pct_slog,
       abs(rev_surprise_pct) AS rev_mag, if(rev_surprise_pct > 0, 1, 0) AS rev_pos
FROM reports
