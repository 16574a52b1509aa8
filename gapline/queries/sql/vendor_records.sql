-- uses: vendor_elements
-- The objects among the elements, with a map of their finite numbers.
SELECT *,
       map_from_entries(list_filter(
           list_transform(json_keys(item), lambda k: {'key': k, 'value': try_cast(item ->> k AS DOUBLE)}),
           lambda entry: isfinite(entry.value)
       )) AS number,
       row_number() OVER (
           PARTITION BY endpoint, symbol, date_text ORDER BY fetched_at DESC, response_id DESC, pos DESC
       ) = 1 AS is_last
FROM vendor_elements
WHERE is_object
