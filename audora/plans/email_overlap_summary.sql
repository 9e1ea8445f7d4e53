-- Per store: distinct stripped emails per vendor, shared, only in one vendor, and the union.
WITH r AS (SELECT 'A' AS vendor, external_store_id AS store_id, email FROM matches_a
           UNION ALL SELECT 'B', external_store_id, email FROM matches_b),
c AS (SELECT vendor, store_id, nullif(regexp_replace(email, '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS email FROM r WHERE store_id IS NOT NULL),
m AS (SELECT store_id, email, bool_or(vendor = 'A') AS in_a, bool_or(vendor = 'B') AS in_b FROM c GROUP BY store_id, email)
SELECT store_id,
       count(*) FILTER (WHERE email IS NOT NULL AND in_a) AS a_emails,
       count(*) FILTER (WHERE email IS NOT NULL AND in_b) AS b_emails,
       count(*) FILTER (WHERE email IS NOT NULL AND in_a AND in_b) AS both,
       count(*) FILTER (WHERE email IS NOT NULL AND in_a AND NOT in_b) AS only_a,
       count(*) FILTER (WHERE email IS NOT NULL AND in_b AND NOT in_a) AS only_b,
       count(*) FILTER (WHERE email IS NOT NULL) AS union_emails
FROM m GROUP BY store_id
