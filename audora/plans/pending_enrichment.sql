-- Lower-cased roster emails without a profile, with their first roster position.
WITH r AS (SELECT row_no, lower(customer_email) AS email FROM roster),
p AS (SELECT email, min(row_no) AS row_no FROM r
      WHERE email IS NOT NULL AND email <> ''
        AND email NOT IN (SELECT email FROM profiles WHERE email IS NOT NULL)
      GROUP BY email)
SELECT email, row_no FROM p
