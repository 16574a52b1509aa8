-- uses: feature_values
WITH measured AS (
    SELECT feature, count(value) AS n_pairs,
           if(count(DISTINCT value) > 1 AND count(DISTINCT target_gap_1) FILTER (value IS NOT NULL) > 1,
              corr(value, target_gap_1), NULL) AS corr
    FROM feature_values
    WHERE split = 'train'
    GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY round(abs(corr), 9) DESC NULLS LAST, feature))::INTEGER AS corr_rank
FROM measured
