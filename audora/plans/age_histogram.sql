-- Vendor B ages per scope in bins whose number follows the age span.
WITH profb AS (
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
sb AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS store_id, age FROM profb
       UNION ALL SELECT 'store', store_id, age FROM profb WHERE store_id IS NOT NULL),
v AS (SELECT scope, store_id, age AS x FROM sb WHERE age IS NOT NULL),
e AS (SELECT scope, store_id, min(x) AS mn, max(x) AS mx FROM v GROUP BY scope, store_id),
e2 AS (SELECT scope, store_id, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
              CAST(least(greatest(CASE WHEN trunc(mx - mn) = 0 THEN 10 ELSE trunc(mx - mn) END, 5), 30) AS INTEGER) AS n FROM e),
b AS (SELECT v.scope, v.store_id, CAST(least(greatest(floor((v.x - e2.lo) * (e2.n / (e2.hi - e2.lo))), 0), e2.n - 1) AS INTEGER) AS bin
      FROM v JOIN e2 ON v.scope = e2.scope AND v.store_id IS NOT DISTINCT FROM e2.store_id),
c AS (SELECT scope, store_id, bin, count(*) AS users FROM b GROUP BY ALL),
g AS (SELECT e2.*, CAST(r.bin AS INTEGER) AS bin FROM e2, range(0, 31) AS r(bin) WHERE r.bin < e2.n)
SELECT g.scope, g.store_id, g.bin, g.lo + g.bin * (g.hi - g.lo) / g.n AS bin_lo,
       CASE WHEN g.bin = g.n - 1 THEN g.hi ELSE g.lo + (g.bin + 1) * (g.hi - g.lo) / g.n END AS bin_hi,
       coalesce(c.users, 0) AS users
FROM g LEFT JOIN c ON c.scope = g.scope AND c.store_id IS NOT DISTINCT FROM g.store_id AND c.bin = g.bin
