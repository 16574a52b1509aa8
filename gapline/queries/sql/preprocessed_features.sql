-- uses: feature_values, preprocess_statistics
WITH cells AS (
    SELECT *, coalesce(abs(value) > 1e12, true) AS is_missing
    FROM feature_values JOIN preprocess_statistics USING (feature)
)
SELECT symbol, date, feature AS input_name, split, if(is_missing, median, least(greatest(value, lo), hi)) AS value
FROM cells WHERE median IS NOT NULL
UNION ALL
SELECT symbol, date, 'missing_' || feature, split, (is_missing OR median IS NULL)::DOUBLE
FROM cells WHERE has_indicator
