-- Vendor A numeric attributes as numbers or NULL, for rows that have attributes.
WITH p AS (
  SELECT record_id, email, external_store_id,
         CASE WHEN response_json IS NULL THEN 'null'
              WHEN NOT json_valid(response_json) THEN 'malformed'
              WHEN json_type(response_json) <> 'OBJECT' THEN 'not_object'
              ELSE 'ok' END AS parse_status,
         CASE WHEN json_valid(response_json) THEN CAST(response_json AS JSON) END AS v
  FROM matches_a),
d AS (SELECT *, parse_status = 'ok' AND json_exists(v, '$.document') AS has_doc,
             CASE WHEN parse_status = 'ok' THEN (CASE WHEN json_exists(v, '$.document') THEN v -> 'document' ELSE v END) END AS d
      FROM p),
o AS (SELECT *, coalesce(CASE WHEN json_type(d) = 'OBJECT' THEN len(json_keys(d)) > 0 END, false) AS d_ok FROM d),
h AS (SELECT *, d_ok AND coalesce(CASE WHEN d_ok THEN json_exists(d, '$.attributes') END, false) AS has_attr FROM o),
a AS (SELECT *, CASE WHEN has_attr THEN d -> 'attributes' WHEN d_ok THEN d END AS a0 FROM h),
e AS (SELECT *, coalesce(json_type(a0) = 'OBJECT', false) AS a_ok FROM a)
SELECT record_id,
       CASE json_type(a0, '$.family.member_count')
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.family.member_count', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                  THEN CAST(regexp_replace(a0 ->> '$.family.member_count', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
         WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.family.member_count') = 'true' THEN 1.0 ELSE 0.0 END
         WHEN 'BIGINT' THEN CAST(a0 ->> '$.family.member_count' AS DOUBLE)
         WHEN 'UBIGINT' THEN CAST(a0 ->> '$.family.member_count' AS DOUBLE)
         WHEN 'DOUBLE' THEN CAST(a0 ->> '$.family.member_count' AS DOUBLE) END AS members,
       CASE json_type(a0, '$.family.adult_count')
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.family.adult_count', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                  THEN CAST(regexp_replace(a0 ->> '$.family.adult_count', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
         WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.family.adult_count') = 'true' THEN 1.0 ELSE 0.0 END
         WHEN 'BIGINT' THEN CAST(a0 ->> '$.family.adult_count' AS DOUBLE)
         WHEN 'UBIGINT' THEN CAST(a0 ->> '$.family.adult_count' AS DOUBLE)
         WHEN 'DOUBLE' THEN CAST(a0 ->> '$.family.adult_count' AS DOUBLE) END AS adults,
       CASE json_type(a0, '$.family.estimated_income')
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.family.estimated_income', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                  THEN CAST(regexp_replace(a0 ->> '$.family.estimated_income', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
         WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.family.estimated_income') = 'true' THEN 1.0 ELSE 0.0 END
         WHEN 'BIGINT' THEN CAST(a0 ->> '$.family.estimated_income' AS DOUBLE)
         WHEN 'UBIGINT' THEN CAST(a0 ->> '$.family.estimated_income' AS DOUBLE)
         WHEN 'DOUBLE' THEN CAST(a0 ->> '$.family.estimated_income' AS DOUBLE) END AS income,
       CASE json_type(a0, '$.family.estimated_wealth[0]')
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.family.estimated_wealth[0]', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                  THEN CAST(regexp_replace(a0 ->> '$.family.estimated_wealth[0]', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
         WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.family.estimated_wealth[0]') = 'true' THEN 1.0 ELSE 0.0 END
         WHEN 'BIGINT' THEN CAST(a0 ->> '$.family.estimated_wealth[0]' AS DOUBLE)
         WHEN 'UBIGINT' THEN CAST(a0 ->> '$.family.estimated_wealth[0]' AS DOUBLE)
         WHEN 'DOUBLE' THEN CAST(a0 ->> '$.family.estimated_wealth[0]' AS DOUBLE) END AS wealth_lo,
       CASE json_type(a0, '$.family.estimated_wealth[1]')
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.family.estimated_wealth[1]', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                  THEN CAST(regexp_replace(a0 ->> '$.family.estimated_wealth[1]', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
         WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.family.estimated_wealth[1]') = 'true' THEN 1.0 ELSE 0.0 END
         WHEN 'BIGINT' THEN CAST(a0 ->> '$.family.estimated_wealth[1]' AS DOUBLE)
         WHEN 'UBIGINT' THEN CAST(a0 ->> '$.family.estimated_wealth[1]' AS DOUBLE)
         WHEN 'DOUBLE' THEN CAST(a0 ->> '$.family.estimated_wealth[1]' AS DOUBLE) END AS wealth_hi,
       CASE json_type(a0, '$.lifestyle_segment')
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.lifestyle_segment', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                  THEN CAST(regexp_replace(a0 ->> '$.lifestyle_segment', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
         WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.lifestyle_segment') = 'true' THEN 1.0 ELSE 0.0 END
         WHEN 'BIGINT' THEN CAST(a0 ->> '$.lifestyle_segment' AS DOUBLE)
         WHEN 'UBIGINT' THEN CAST(a0 ->> '$.lifestyle_segment' AS DOUBLE)
         WHEN 'DOUBLE' THEN CAST(a0 ->> '$.lifestyle_segment' AS DOUBLE) END AS lifestyle
FROM e WHERE a_ok
