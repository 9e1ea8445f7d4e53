-- Users, distinct states and cities, mean income and interests with data, per vendor and scope.
WITH profa AS (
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
profb AS (
  WITH raw AS (
    SELECT record_id, email, external_store_id, response_json AS t,
           CASE WHEN json_valid(response_json) AND json_type(response_json) = 'VARCHAR'
                THEN CAST(response_json AS JSON) ->> '$' END AS inner_text
    FROM matches_b),
  docs AS (
    SELECT record_id, email, external_store_id,
           CASE WHEN inner_text IS NOT NULL
                THEN (CASE WHEN json_valid(inner_text) AND json_type(inner_text) = 'OBJECT' THEN CAST(inner_text AS JSON) END)
                ELSE (CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END) END AS d
    FROM raw),
  k AS (
    SELECT bool_or(coalesce(json_type(d, '$.fullcontact.ageRange') NOT IN ('OBJECT', 'ARRAY'), false)) AS c0,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.age') NOT IN ('OBJECT', 'ARRAY'), false)) AS c1,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.age.value') NOT IN ('OBJECT', 'ARRAY'), false)) AS c2,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.gender') NOT IN ('OBJECT', 'ARRAY'), false)) AS c3,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.household.finance.income') NOT IN ('OBJECT', 'ARRAY'), false)) AS c4,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.household.finance.netWorth') NOT IN ('OBJECT', 'ARRAY'), false)) AS c5,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.household.finance.netWorthRange') NOT IN ('OBJECT', 'ARRAY'), false)) AS c6,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.household.homeInfo.maritalStatus') NOT IN ('OBJECT', 'ARRAY'), false)) AS c7,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.household.homeInfo.ownerOrRenter') NOT IN ('OBJECT', 'ARRAY'), false)) AS c8,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.locations[0].city') NOT IN ('OBJECT', 'ARRAY'), false)) AS c9,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.locations[0].region') NOT IN ('OBJECT', 'ARRAY'), false)) AS c10,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.locations[0].regionCode') NOT IN ('OBJECT', 'ARRAY'), false)) AS c11,
           bool_or(coalesce(json_type(d, '$.fullcontact.details.name.full') NOT IN ('OBJECT', 'ARRAY'), false)) AS c12,
           bool_or(coalesce(json_type(d, '$.fullcontact.fullName') NOT IN ('OBJECT', 'ARRAY'), false)) AS c13,
           bool_or(coalesce(json_type(d, '$.fullcontact.gender') NOT IN ('OBJECT', 'ARRAY'), false)) AS c14,
           bool_or(coalesce(json_type(d, '$.fullcontact.location') NOT IN ('OBJECT', 'ARRAY'), false)) AS c15
    FROM docs WHERE d IS NOT NULL)
  SELECT record_id, email, external_store_id AS store_id,
         CASE WHEN k.c14 THEN CASE WHEN json_type(d, '$.fullcontact.gender') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.gender' END WHEN k.c3 THEN CASE WHEN json_type(d, '$.fullcontact.details.gender') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.gender' END END AS gender,
         CASE WHEN k.c10 THEN CASE WHEN json_type(d, '$.fullcontact.details.locations[0].region') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.locations[0].region' END WHEN k.c11 THEN CASE WHEN json_type(d, '$.fullcontact.details.locations[0].regionCode') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.locations[0].regionCode' END WHEN k.c15 THEN CASE WHEN json_type(d, '$.fullcontact.location') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.location' END END AS state,
         CASE WHEN k.c9 THEN CASE WHEN json_type(d, '$.fullcontact.details.locations[0].city') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.locations[0].city' END END AS city,
         CASE WHEN k.c13 THEN CASE WHEN json_type(d, '$.fullcontact.fullName') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.fullName' END WHEN k.c12 THEN CASE WHEN json_type(d, '$.fullcontact.details.name.full') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.name.full' END END AS name,
         CASE WHEN k.c2 THEN CASE json_type(d, '$.fullcontact.details.age.value')
             WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(d ->> '$.fullcontact.details.age.value', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                      THEN CAST(regexp_replace(d ->> '$.fullcontact.details.age.value', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
             WHEN 'BOOLEAN' THEN CASE WHEN (d ->> '$.fullcontact.details.age.value') = 'true' THEN 1.0 ELSE 0.0 END
             WHEN 'BIGINT' THEN CAST(d ->> '$.fullcontact.details.age.value' AS DOUBLE)
             WHEN 'UBIGINT' THEN CAST(d ->> '$.fullcontact.details.age.value' AS DOUBLE)
             WHEN 'DOUBLE' THEN CAST(d ->> '$.fullcontact.details.age.value' AS DOUBLE) END WHEN k.c1 THEN CASE json_type(d, '$.fullcontact.details.age')
             WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(d ->> '$.fullcontact.details.age', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                      THEN CAST(regexp_replace(d ->> '$.fullcontact.details.age', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
             WHEN 'BOOLEAN' THEN CASE WHEN (d ->> '$.fullcontact.details.age') = 'true' THEN 1.0 ELSE 0.0 END
             WHEN 'BIGINT' THEN CAST(d ->> '$.fullcontact.details.age' AS DOUBLE)
             WHEN 'UBIGINT' THEN CAST(d ->> '$.fullcontact.details.age' AS DOUBLE)
             WHEN 'DOUBLE' THEN CAST(d ->> '$.fullcontact.details.age' AS DOUBLE) END WHEN k.c0 THEN CASE json_type(d, '$.fullcontact.ageRange')
             WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(d ->> '$.fullcontact.ageRange', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                      THEN CAST(regexp_replace(d ->> '$.fullcontact.ageRange', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
             WHEN 'BOOLEAN' THEN CASE WHEN (d ->> '$.fullcontact.ageRange') = 'true' THEN 1.0 ELSE 0.0 END
             WHEN 'BIGINT' THEN CAST(d ->> '$.fullcontact.ageRange' AS DOUBLE)
             WHEN 'UBIGINT' THEN CAST(d ->> '$.fullcontact.ageRange' AS DOUBLE)
             WHEN 'DOUBLE' THEN CAST(d ->> '$.fullcontact.ageRange' AS DOUBLE) END END AS age,
         CASE WHEN k.c4 THEN CASE WHEN json_type(d, '$.fullcontact.details.household.finance.income') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.household.finance.income' END END AS income,
         CASE WHEN k.c5 THEN CASE WHEN json_type(d, '$.fullcontact.details.household.finance.netWorth') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.household.finance.netWorth' END WHEN k.c6 THEN CASE WHEN json_type(d, '$.fullcontact.details.household.finance.netWorthRange') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.household.finance.netWorthRange' END END AS net_worth,
         CASE WHEN k.c8 THEN CASE WHEN json_type(d, '$.fullcontact.details.household.homeInfo.ownerOrRenter') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.household.homeInfo.ownerOrRenter' END END AS owner_or_renter,
         CASE WHEN k.c7 THEN CASE WHEN json_type(d, '$.fullcontact.details.household.homeInfo.maritalStatus') NOT IN ('OBJECT', 'ARRAY') THEN d ->> '$.fullcontact.details.household.homeInfo.maritalStatus' END END AS marital
  FROM docs CROSS JOIN k
),
sc AS (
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
  io AS (SELECT record_id, external_store_id AS store_id, a0 -> 'interests' AS obj
         FROM e WHERE a_ok AND json_type(a0, '$.interests') = 'OBJECT'),
  kv AS (SELECT record_id, store_id, obj, unnest(json_keys(obj)) AS interest_key FROM io),
  x AS (SELECT record_id, store_id, interest_key, obj -> ('$."' || interest_key || '"') AS v
        FROM kv WHERE interest_key NOT IN ('id', 'created_at')),
  n AS (SELECT record_id, store_id, interest_key,
               CASE json_type(v)
                 WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(v ->> '$', '[\s\x0B\x{85}\x1C-\x1F\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x{85}\x1C-\x1F\p{Z}]*')
                                          THEN CAST(regexp_replace(v ->> '$', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS DOUBLE) END
                 WHEN 'BOOLEAN' THEN CASE WHEN (v ->> '$') = 'true' THEN 1.0 ELSE 0.0 END
                 WHEN 'BIGINT' THEN CAST(v ->> '$' AS DOUBLE)
                 WHEN 'UBIGINT' THEN CAST(v ->> '$' AS DOUBLE)
                 WHEN 'DOUBLE' THEN CAST(v ->> '$' AS DOUBLE) END AS score
        FROM x),
  scores AS (SELECT record_id, store_id, interest_key,
                    array_to_string(list_transform(regexp_extract_all(replace(interest_key, '_', ' '), '(\p{L}+|[^\p{L}]+)'),
                                                   lambda r: upper(r[1]) || lower(r[2:])), '') AS interest,
                    score
             FROM n WHERE score IS NOT NULL)
  SELECT record_id, store_id, interest_key, interest, score FROM scores
),
r AS (SELECT 'A' AS vendor, store_id, state, city, income FROM profa UNION ALL SELECT 'B', store_id, state, city, NULL FROM profb),
s AS (SELECT vendor, 'all' AS scope, CAST(NULL AS VARCHAR) AS store_id, state, city, income FROM r
      UNION ALL SELECT vendor, 'store', store_id, state, city, income FROM r WHERE store_id IS NOT NULL),
i AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS store_id, count(DISTINCT interest) AS interests FROM sc
      UNION ALL SELECT 'store', store_id, count(DISTINCT interest) FROM sc WHERE store_id IS NOT NULL GROUP BY store_id),
agg AS (SELECT vendor, scope, store_id, count(*) AS users, count(DISTINCT state) AS states, count(DISTINCT city) AS cities,
               CAST(avg(income) AS DOUBLE) AS mean_income FROM s GROUP BY vendor, scope, store_id)
SELECT agg.vendor, agg.scope, agg.store_id, users, states, cities, mean_income,
       CASE WHEN agg.vendor = 'A' THEN coalesce(i.interests, 0) END AS interests
FROM agg LEFT JOIN i ON agg.scope = i.scope AND agg.store_id IS NOT DISTINCT FROM i.store_id
