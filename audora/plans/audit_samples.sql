-- Ordered samples of updated, complete and incomplete profiles.
WITH s AS (
  SELECT 'updated' AS sample, 5 AS size, * FROM profiles WHERE external_store_id IS NOT NULL AND store_info_updated_at IS NOT NULL
  UNION ALL SELECT 'complete', 5, * FROM profiles WHERE external_store_id IS NOT NULL AND store_name IS NOT NULL
  UNION ALL SELECT 'incomplete', 3, * FROM profiles WHERE external_store_id IS NULL OR store_name IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sample ORDER BY email ASC NULLS FIRST, processed_at ASC NULLS FIRST,
                                   external_store_id ASC NULLS FIRST, store_name ASC NULLS FIRST) AS rank FROM s)
SELECT sample, CAST(rank AS INTEGER) AS rank, email, external_store_id, store_name,
       external_store_id IS NOT NULL AS has_store_id, store_name IS NOT NULL AS has_store_name
FROM r WHERE rank <= size
