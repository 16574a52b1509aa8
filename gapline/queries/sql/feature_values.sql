-- uses: event_features, time_split
-- One row per complete event and feature.
SELECT symbol, date, split, target_gap_1, feature, value
FROM (
    FROM (SELECT symbol, date, COLUMNS(* EXCLUDE (symbol, date, pre_close, open, close))::DOUBLE FROM event_features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, date))))
)
JOIN time_split USING (symbol, date)
