-- uses: feature_values
WITH cells AS (
    SELECT feature, if(split = 'train', NULL, date_trunc('quarter', date)::DATE) AS own_quarter,
           if(abs(value) <= 1e12, round(value, 9), NULL) AS value
    FROM feature_values
),
-- Every quarter with its own cells and a copy of all train cells.
sides AS (
    SELECT feature, quarter_start, own_quarter IS NULL AS is_train, value
    FROM cells
    JOIN (SELECT DISTINCT own_quarter AS quarter_start FROM cells WHERE own_quarter IS NOT NULL)
      ON coalesce(own_quarter = quarter_start, true)
),
running AS (
    SELECT *, count(value) FILTER (is_train) OVER so_far AS train_so_far,
           count(value) FILTER (NOT is_train) OVER so_far AS own_so_far,
           count(value) FILTER (is_train) OVER whole AS train_present,
           count(value) FILTER (NOT is_train) OVER whole AS n_present
    FROM sides
    WINDOW whole AS (PARTITION BY feature, quarter_start), so_far AS (PARTITION BY feature, quarter_start ORDER BY value)
)
SELECT feature, quarter_start, n_present, avg((value IS NULL)::INTEGER) FILTER (NOT is_train) AS missing_share,
       train_present, avg((value IS NULL)::INTEGER) FILTER (is_train) AS train_missing_share,
       max(abs(own_so_far / nullif(n_present, 0) - train_so_far / nullif(train_present, 0))) AS ks,
       coalesce(ks > 1.63 * sqrt(1 / n_present + 1 / train_present), false) AS is_drifted
FROM running
GROUP BY feature, quarter_start, n_present, train_present
