-- uses: classification_metrics, regression_metrics
WITH measured AS (
    SELECT 'cls' AS task, model, split, auc AS score FROM classification_metrics
    UNION ALL
    SELECT 'reg', model, split, mae FROM regression_metrics
), by_model AS (
    SELECT task, model, max(score) FILTER (split = 'train') AS train_score,
           max(score) FILTER (split = 'bt') AS bt_score, max(score) FILTER (split = 'fw') AS fw_score
    FROM measured
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (
           PARTITION BY task
           ORDER BY if(task = 'cls', -bt_score, bt_score) NULLS LAST, list_position(['eps', 'rev', 'flat'], model)
       ))::INTEGER AS bt_rank,
       bt_rank = 1 AS is_best
FROM by_model
