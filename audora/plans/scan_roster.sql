-- The roster as stored, with its file positions.
SELECT row_no, customer_email, external_store_id, name FROM roster
