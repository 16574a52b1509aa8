-- uses: feature_values
WITH train AS (
    SELECT feature, if(abs(value) <= 1e12, value, NULL) AS x FROM feature_values WHERE split = 'train'
), bounds AS (
    SELECT feature, quantile_cont(x, 0.01) AS lo, quantile_cont(x, 0.99) AS hi FROM train GROUP BY feature
)
SELECT feature, count(x) AS n_present, count(*) - count(x) AS n_missing, lo, hi,
       median(least(greatest(x, lo), hi)) FILTER (x IS NOT NULL) AS median, n_missing > 0 AS has_indicator
FROM train JOIN bounds USING (feature)
GROUP BY feature, lo, hi
