-- Folder-safe names of every store id in either match table.
WITH ids AS (SELECT external_store_id AS s FROM matches_a UNION SELECT external_store_id FROM matches_b),
k AS (SELECT s,
             replace(replace(regexp_replace(regexp_replace(s, '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '[^\p{L}\p{N}_-]', '', 'g'), '-', '_'), '__', '_') AS slug,
             replace(regexp_replace(s, '[^\p{L}\p{N}_-]', '', 'g'), '-', '_') AS cslug
      FROM ids WHERE s IS NOT NULL)
SELECT s AS store_id,
       CASE WHEN slug = '' THEN 'Store' ELSE slug END AS slug,
       CASE WHEN cslug = '' THEN 'store' ELSE cslug END AS compare_slug
FROM k
