-- Per store, the emails both vendors matched.
WITH r AS (SELECT 'A' AS vendor, external_store_id AS store_id, email FROM matches_a
           UNION ALL SELECT 'B', external_store_id, email FROM matches_b),
c AS (SELECT vendor, store_id, nullif(regexp_replace(email, '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS email FROM r WHERE store_id IS NOT NULL),
m AS (SELECT store_id, email, bool_or(vendor = 'A') AS in_a, bool_or(vendor = 'B') AS in_b FROM c GROUP BY store_id, email)
SELECT store_id, email FROM m WHERE email IS NOT NULL AND in_a AND in_b
