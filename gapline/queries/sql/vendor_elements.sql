-- uses: vendor_calls
WITH arrays AS (
    SELECT * EXCLUDE (payload),
           CASE WHEN json_type(payload) = 'OBJECT' AND endpoint IN ('daily', 'hourly')
                THEN json_extract(payload, '$.historical[*]')
                ELSE json_extract(payload, '$[*]') END AS items
    FROM vendor_calls
), items AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INTEGER AS pos
    FROM arrays
)
SELECT *,
       coalesce(json_type(item) = 'OBJECT', false) AS is_object,
       regexp_replace(item ->> '$.date', '^\s+|\s+$', '', 'g') AS date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS date
FROM items
