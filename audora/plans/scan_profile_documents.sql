-- The profile documents as stored.
SELECT email, data, processed_at, external_store_id, store_name, store_info_updated_at FROM profiles
