-- Roster rows at 1-based file positions 1..400 (the default batch), before de-duplication.
SELECT position, row_no, customer_email, external_store_id, name
FROM (SELECT row_number() OVER (ORDER BY row_no) AS position, * FROM roster) AS r
WHERE position BETWEEN 1 AND 400
