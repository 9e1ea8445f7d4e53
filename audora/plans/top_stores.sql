-- The ten (store name, store id) pairs with the most tagged profiles.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY profiles DESC, store_name ASC, external_store_id ASC NULLS FIRST) AS INTEGER) AS rank,
         store_name, external_store_id, profiles
  FROM (SELECT store_name, external_store_id, count(*) AS profiles FROM profiles
        WHERE store_name IS NOT NULL GROUP BY store_name, external_store_id) AS g) AS t
WHERE rank <= 10
