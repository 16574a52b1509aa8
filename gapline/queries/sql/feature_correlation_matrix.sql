-- uses: feature_values, time_split
WITH variables AS (
    SELECT symbol, date, feature, value FROM feature_values WHERE split = 'train'
    UNION ALL
    SELECT symbol, date, 'target_gap_1', target_gap_1 FROM time_split WHERE split = 'train'
), paired AS (
    SELECT a.feature AS name_a, b.feature AS name_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM variables a JOIN variables b USING (symbol, date)
    WHERE a.feature < b.feature
)
SELECT name_a, name_b, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), if(abs(corr(x, y)) <= 1e-9, 0, corr(x, y)), NULL) AS corr
FROM paired
GROUP BY name_a, name_b
