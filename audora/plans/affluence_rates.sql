-- Percent of vendor A rows owning their home and with income above 75,000, per scope.
WITH prof AS (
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
  e AS (SELECT *, coalesce(json_type(a0) = 'OBJECT', false) AS a_ok FROM a),
  f AS (SELECT record_id, email, external_store_id AS store_id,
               CASE WHEN a_ok THEN CASE WHEN json_type(a0, '$.gender') = 'VARCHAR' THEN a0 ->> '$.gender' END END AS gender,
               CASE WHEN a_ok THEN CASE WHEN json_type(a0, '$.state') = 'VARCHAR' THEN a0 ->> '$.state' END END AS state,
               CASE WHEN a_ok THEN CASE WHEN json_type(a0, '$.city') = 'VARCHAR' THEN a0 ->> '$.city' END END AS city,
               CASE WHEN a_ok THEN CASE WHEN json_type(a0, '$.family.estimated_education_level') = 'VARCHAR' THEN a0 ->> '$.family.estimated_education_level' END END AS education,
               CASE WHEN a_ok THEN CASE WHEN json_type(a0, '$.political_party_affiliation') = 'VARCHAR' THEN a0 ->> '$.political_party_affiliation' END END AS party,
               CASE WHEN a_ok THEN CASE json_type(a0, '$.family.estimated_income')
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.family.estimated_income', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                    THEN CAST(regexp_replace(a0 ->> '$.family.estimated_income', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
           WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.family.estimated_income') = 'true' THEN 1.0 ELSE 0.0 END
           WHEN 'BIGINT' THEN CAST(a0 ->> '$.family.estimated_income' AS DOUBLE)
           WHEN 'UBIGINT' THEN CAST(a0 ->> '$.family.estimated_income' AS DOUBLE)
           WHEN 'DOUBLE' THEN CAST(a0 ->> '$.family.estimated_income' AS DOUBLE) END END AS income,
               CASE WHEN a_ok THEN CASE json_type(a0, '$.family.estimated_wealth[0]')
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.family.estimated_wealth[0]', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                    THEN CAST(regexp_replace(a0 ->> '$.family.estimated_wealth[0]', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
           WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.family.estimated_wealth[0]') = 'true' THEN 1.0 ELSE 0.0 END
           WHEN 'BIGINT' THEN CAST(a0 ->> '$.family.estimated_wealth[0]' AS DOUBLE)
           WHEN 'UBIGINT' THEN CAST(a0 ->> '$.family.estimated_wealth[0]' AS DOUBLE)
           WHEN 'DOUBLE' THEN CAST(a0 ->> '$.family.estimated_wealth[0]' AS DOUBLE) END END AS wealth_lo,
               CASE WHEN a_ok THEN CASE json_type(a0, '$.family.estimated_wealth[1]')
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.family.estimated_wealth[1]', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                    THEN CAST(regexp_replace(a0 ->> '$.family.estimated_wealth[1]', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
           WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.family.estimated_wealth[1]') = 'true' THEN 1.0 ELSE 0.0 END
           WHEN 'BIGINT' THEN CAST(a0 ->> '$.family.estimated_wealth[1]' AS DOUBLE)
           WHEN 'UBIGINT' THEN CAST(a0 ->> '$.family.estimated_wealth[1]' AS DOUBLE)
           WHEN 'DOUBLE' THEN CAST(a0 ->> '$.family.estimated_wealth[1]' AS DOUBLE) END END AS wealth_hi,
               CASE WHEN a_ok THEN CASE json_type(a0, '$.family.member_count')
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.family.member_count', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                    THEN CAST(regexp_replace(a0 ->> '$.family.member_count', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
           WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.family.member_count') = 'true' THEN 1.0 ELSE 0.0 END
           WHEN 'BIGINT' THEN CAST(a0 ->> '$.family.member_count' AS DOUBLE)
           WHEN 'UBIGINT' THEN CAST(a0 ->> '$.family.member_count' AS DOUBLE)
           WHEN 'DOUBLE' THEN CAST(a0 ->> '$.family.member_count' AS DOUBLE) END END AS members,
               CASE WHEN a_ok THEN CASE json_type(a0, '$.lifestyle_segment')
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a0 ->> '$.lifestyle_segment', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                    THEN CAST(regexp_replace(a0 ->> '$.lifestyle_segment', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
           WHEN 'BOOLEAN' THEN CASE WHEN (a0 ->> '$.lifestyle_segment') = 'true' THEN 1.0 ELSE 0.0 END
           WHEN 'BIGINT' THEN CAST(a0 ->> '$.lifestyle_segment' AS DOUBLE)
           WHEN 'UBIGINT' THEN CAST(a0 ->> '$.lifestyle_segment' AS DOUBLE)
           WHEN 'DOUBLE' THEN CAST(a0 ->> '$.lifestyle_segment' AS DOUBLE) END END AS lifestyle,
               CASE WHEN a_ok AND json_type(a0, '$.family.home_owner') = 'BOOLEAN' THEN (a0 ->> '$.family.home_owner') = 'true' END AS home_owner,
               lower(regexp_replace(CASE WHEN a_ok THEN CASE WHEN json_type(a0, '$.estimated_married') = 'VARCHAR' THEN a0 ->> '$.estimated_married' END END, '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g')) AS married
        FROM e)
  SELECT record_id, email, store_id, gender, state, city, education, party, income, wealth_lo, wealth_hi,
         (wealth_lo + wealth_hi) / 2 AS wealth_mid, members, lifestyle, home_owner,
         CASE WHEN married = 'married' THEN 'Married' WHEN married = 'single' THEN 'Single' ELSE 'Not disclosed' END AS marital
  FROM f
),
s AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS store_id, * EXCLUDE (store_id) FROM prof
      UNION ALL
      SELECT 'store', store_id, * EXCLUDE (store_id) FROM prof WHERE store_id IS NOT NULL)
SELECT scope, store_id, count(*) AS rows,
       100.0 * count(*) FILTER (WHERE home_owner) / count(*) AS pct_home_owner,
       100.0 * count(*) FILTER (WHERE income > 75000) / count(*) AS pct_income_over_75k
FROM s GROUP BY scope, store_id
