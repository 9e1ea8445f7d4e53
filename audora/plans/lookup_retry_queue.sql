-- Pending roster emails whose every lookup failed, with attempts, last status and last attempt time.
WITH r AS (SELECT row_no, lower(customer_email) AS email FROM roster),
p AS (SELECT email, min(row_no) AS row_no FROM r
      WHERE email IS NOT NULL AND email <> ''
        AND email NOT IN (SELECT email FROM profiles WHERE email IS NOT NULL)
      GROUP BY email),
l AS (SELECT email, http_status, answered_at,
             row_number() OVER (PARTITION BY email ORDER BY answered_at DESC, http_status DESC) AS k,
             count(*) OVER (PARTITION BY email) AS attempts,
             max(answered_at) OVER (PARTITION BY email) AS last_attempt_at,
             bool_or(http_status = 200) OVER (PARTITION BY email) AS ok
      FROM lookups)
SELECT p.email, p.row_no AS first_row_no, l.attempts, l.http_status AS last_status, l.last_attempt_at
FROM p JOIN l ON p.email = l.email AND l.k = 1 AND NOT l.ok
