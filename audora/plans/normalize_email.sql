-- Each vendor A match row's email in its enrichment, tagging and comparison forms.
SELECT record_id,
       lower(email) AS email_enrich,
       nullif(regexp_replace(lower(email), '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS email_tag,
       nullif(regexp_replace(email, '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS email_compare
FROM matches_a
