-- uses: vendor_elements, vendor_records
SELECT response_id, pos, e.symbol, e.chunk_seq, e.date, number['close'] AS close,
       CASE WHEN NOT e.is_object THEN 'not_object'
            WHEN coalesce(e.date_text, '') = '' THEN 'undated'
            WHEN e.date IS NULL THEN 'bad_date'
            WHEN NOT is_last THEN 'superseded'
            ELSE 'kept' END AS fate
FROM vendor_elements e LEFT JOIN vendor_records USING (response_id, pos)
WHERE e.endpoint = 'daily'
