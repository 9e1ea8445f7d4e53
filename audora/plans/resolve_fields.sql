-- The payload path chosen for each vendor B field: its first candidate that is a leaf somewhere
-- in the table (the net-worth fallback path the vendor uses is netWorthRange).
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
SELECT 'gender' AS field, CASE WHEN k.c14 THEN 'fullcontact.gender' WHEN k.c3 THEN 'fullcontact.details.gender' END AS path FROM k
UNION ALL
SELECT 'state' AS field, CASE WHEN k.c10 THEN 'fullcontact.details.locations[0].region' WHEN k.c11 THEN 'fullcontact.details.locations[0].regionCode' WHEN k.c15 THEN 'fullcontact.location' END AS path FROM k
UNION ALL
SELECT 'city' AS field, CASE WHEN k.c9 THEN 'fullcontact.details.locations[0].city' END AS path FROM k
UNION ALL
SELECT 'name' AS field, CASE WHEN k.c13 THEN 'fullcontact.fullName' WHEN k.c12 THEN 'fullcontact.details.name.full' END AS path FROM k
UNION ALL
SELECT 'age' AS field, CASE WHEN k.c2 THEN 'fullcontact.details.age.value' WHEN k.c1 THEN 'fullcontact.details.age' WHEN k.c0 THEN 'fullcontact.ageRange' END AS path FROM k
UNION ALL
SELECT 'income' AS field, CASE WHEN k.c4 THEN 'fullcontact.details.household.finance.income' END AS path FROM k
UNION ALL
SELECT 'net_worth' AS field, CASE WHEN k.c5 THEN 'fullcontact.details.household.finance.netWorth' WHEN k.c6 THEN 'fullcontact.details.household.finance.netWorthRange' END AS path FROM k
UNION ALL
SELECT 'owner_or_renter' AS field, CASE WHEN k.c8 THEN 'fullcontact.details.household.homeInfo.ownerOrRenter' END AS path FROM k
UNION ALL
SELECT 'marital' AS field, CASE WHEN k.c7 THEN 'fullcontact.details.household.homeInfo.maritalStatus' END AS path FROM k
UNION ALL
SELECT 'state_compare' AS field, CASE WHEN k.c11 THEN 'fullcontact.details.locations[0].regionCode' WHEN k.c10 THEN 'fullcontact.details.locations[0].region' END AS path FROM k
