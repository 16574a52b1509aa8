-- uses: preprocessed_features
SELECT * FROM preprocessed_features
