-- Every roster row classed by tagging outcome.
WITH c AS (SELECT row_no, nullif(regexp_replace(lower(customer_email), '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g'), '') AS email FROM roster),
k AS (SELECT DISTINCT email FROM profiles WHERE email IS NOT NULL),
a AS (SELECT c.row_no, c.email,
             CASE WHEN c.email IS NULL THEN 'error' WHEN k.email IS NOT NULL THEN 'updated' ELSE 'not_found' END AS outcome
      FROM c LEFT JOIN k ON c.email = k.email)
SELECT row_no, email, outcome FROM a
