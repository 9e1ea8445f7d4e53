-- Emails stored under more than one profile document once lower-cased and stripped.
WITH k AS (SELECT nullif(regexp_replace(lower(email), '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS email_key, email, external_store_id
           FROM profiles)
SELECT email_key AS email, count(*) AS documents, count(DISTINCT email) AS spellings, count(DISTINCT external_store_id) AS store_ids
FROM k WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(*) > 1
