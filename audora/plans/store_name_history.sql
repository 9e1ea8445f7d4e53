-- Names the roster gives each store id, with their first and last position.
WITH cleaned AS (
    SELECT row_no,
           nullif(regexp_replace(external_store_id, '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS store_id,
           nullif(regexp_replace(name, '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS store_name
    FROM roster
)
SELECT store_id, store_name, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS roster_rows
FROM cleaned
WHERE store_id IS NOT NULL AND store_name IS NOT NULL
GROUP BY ALL
