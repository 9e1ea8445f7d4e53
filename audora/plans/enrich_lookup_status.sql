-- Per pending roster email: lookup attempts, the status of the latest attempt and the outcome.
WITH r AS (SELECT row_no, lower(customer_email) AS email FROM roster),
p AS (SELECT email, min(row_no) AS row_no FROM r
      WHERE email IS NOT NULL AND email <> ''
        AND email NOT IN (SELECT email FROM profiles WHERE email IS NOT NULL)
      GROUP BY email),
l AS (SELECT email, http_status,
             row_number() OVER (PARTITION BY email ORDER BY answered_at DESC, http_status DESC) AS k,
             count(*) OVER (PARTITION BY email) AS attempts,
             bool_or(http_status = 200) OVER (PARTITION BY email) AS ok
      FROM lookups)
SELECT p.email, p.row_no AS first_row_no, coalesce(l.attempts, 0) AS attempts, l.http_status AS last_status,
       CASE WHEN l.ok THEN 'stored' WHEN coalesce(l.attempts, 0) > 0 THEN 'failed' ELSE 'no_answer' END AS status
FROM p LEFT JOIN (SELECT * FROM l WHERE k = 1) AS l ON p.email = l.email
