-- Rows per vendor in each store and their absolute difference.
SELECT store_id,
       count(*) FILTER (WHERE vendor = 'A') AS a_rows,
       count(*) FILTER (WHERE vendor = 'B') AS b_rows,
       abs(count(*) FILTER (WHERE vendor = 'A') - count(*) FILTER (WHERE vendor = 'B')) AS diff
FROM (SELECT 'A' AS vendor, external_store_id AS store_id FROM matches_a
      UNION ALL SELECT 'B', external_store_id FROM matches_b) AS r
WHERE store_id IS NOT NULL
GROUP BY store_id
