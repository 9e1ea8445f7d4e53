-- Roster rows cleaned for store tagging.
SELECT row_no,
       nullif(regexp_replace(lower(customer_email), '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS email,
       nullif(regexp_replace(external_store_id, '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS store_id,
       nullif(regexp_replace(name, '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS store_name,
       nullif(regexp_replace(lower(customer_email), '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') IS NULL AS email_error
FROM roster
