-- uses: baseline_predictions
SELECT model, split, count(*) AS n_events, avg(abs(y - predicted)) AS mae,
       if(min(y) = max(y), (mae = 0)::DOUBLE, 1 - sum((y - predicted) ** 2) / regr_syy(y, y)) AS r2,
       if(min(y) < max(y) AND min(predicted) < max(predicted), corr(y, predicted), NULL) AS corr
FROM baseline_predictions
GROUP BY model, split
