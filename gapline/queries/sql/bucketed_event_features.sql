-- uses: event_features
SELECT * FROM event_features
