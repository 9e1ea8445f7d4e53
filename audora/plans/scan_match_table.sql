-- Both vendors' match rows with standard column names, tagged by vendor.
SELECT 'A' AS vendor, record_id, email, response_json AS payload, external_store_id FROM matches_a
UNION ALL
SELECT 'B', record_id, email, response_json, external_store_id FROM matches_b
