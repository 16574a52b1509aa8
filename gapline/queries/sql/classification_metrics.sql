-- uses: baseline_predictions
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, split ORDER BY p)
              + (count(*) OVER (PARTITION BY model, split, p) - 1) / 2 AS mid_rank
    FROM baseline_predictions
)
SELECT model, split,
       count(*) FILTER (p >= 0.5 AND y > 0) AS tp, count(*) FILTER (p >= 0.5 AND y <= 0) AS fp,
       count(*) FILTER (p < 0.5 AND y > 0) AS fn, count(*) FILTER (p < 0.5 AND y <= 0) AS tn,
       (tp + tn) / count(*) AS acc, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
       (sum(mid_rank) FILTER (y > 0) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM ranked
GROUP BY model, split
