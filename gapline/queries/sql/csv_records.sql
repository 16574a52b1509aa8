SELECT *,
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
       ) AS field
FROM csv_lines
WHERE line_no <> 1
