-- uses: request_features
SELECT * FROM request_features
