-- Profiles with store id, store name, both, lacking either, and percent with both.
SELECT count(*) AS profiles,
       count(external_store_id) AS with_store_id,
       count(store_name) AS with_store_name,
       count(*) FILTER (WHERE external_store_id IS NOT NULL AND store_name IS NOT NULL) AS with_both,
       count(*) - count(*) FILTER (WHERE external_store_id IS NOT NULL AND store_name IS NOT NULL) AS lacking_either,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE external_store_id IS NOT NULL AND store_name IS NOT NULL) / count(*) END AS pct_with_both
FROM profiles
