-- uses: score_features, key_metric_features, ratio_features
SELECT * FROM score_features FULL JOIN key_metric_features USING (symbol) FULL JOIN ratio_features USING (symbol)
