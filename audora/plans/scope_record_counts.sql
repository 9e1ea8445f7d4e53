-- Match rows per vendor, overall and per store.
WITH r AS (SELECT 'A' AS vendor, external_store_id AS store_id FROM matches_a
           UNION ALL SELECT 'B', external_store_id FROM matches_b)
SELECT vendor, 'all' AS scope, CAST(NULL AS VARCHAR) AS store_id, count(*) AS rows FROM r GROUP BY vendor
UNION ALL
SELECT vendor, 'store', store_id, count(*) FROM r WHERE store_id IS NOT NULL GROUP BY vendor, store_id
