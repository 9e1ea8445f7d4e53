-- Vendor B interest mentions per label and scope, from the signals below (the survey and market-trend
-- objects of these tables are groups of leaves; listed interests are text or {"name": text}).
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
d2 AS (SELECT record_id, external_store_id AS store_id, d FROM docs WHERE d IS NOT NULL),
sv AS (SELECT record_id, store_id, d -> '$.fullcontact.details.surveys' AS o FROM d2 WHERE json_type(d, '$.fullcontact.details.surveys') = 'OBJECT'),
sg AS (SELECT record_id, store_id, o, unnest(json_keys(o)) AS grp FROM sv),
sk AS (SELECT record_id, store_id, grp, o -> ('$."' || grp || '"') AS g FROM sg),
sl AS (SELECT record_id, store_id, grp, g, unnest(json_keys(g)) AS key FROM sk WHERE json_type(g) = 'OBJECT'),
survey AS (SELECT record_id, store_id, 'survey' AS source, 'fullcontact.details.surveys.' || grp || '.' || key AS path, key AS label
           FROM sl WHERE json_type(g -> ('$."' || key || '"')) = 'VARCHAR'
                     AND upper(regexp_replace(g ->> ('$."' || key || '"'), '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g')) = 'Y'),
tv AS (SELECT record_id, store_id, d -> '$.fullcontact.details.marketTrends' AS o FROM d2 WHERE json_type(d, '$.fullcontact.details.marketTrends') = 'OBJECT'),
tg AS (SELECT record_id, store_id, o, unnest(json_keys(o)) AS grp FROM tv),
tk AS (SELECT record_id, store_id, grp, o -> ('$."' || grp || '"') AS g FROM tg),
tl AS (SELECT record_id, store_id, grp, g, unnest(json_keys(g)) AS key FROM tk WHERE json_type(g) = 'OBJECT'),
trend AS (SELECT record_id, store_id, 'trend' AS source, 'fullcontact.details.marketTrends.' || grp || '.' || key AS path, key AS label
          FROM tl WHERE json_type(g -> ('$."' || key || '"')) = 'VARCHAR'
                    AND regexp_replace(g ->> ('$."' || key || '"'), '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') IN ('Likely', 'Highly Likely')),
lv AS (SELECT record_id, store_id, d -> '$.fullcontact.details.interests' AS a FROM d2 WHERE json_type(d, '$.fullcontact.details.interests') = 'ARRAY'),
li AS (SELECT record_id, store_id, a, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS i FROM lv),
le AS (SELECT record_id, store_id, i, a -> CAST(i AS INTEGER) AS x FROM li),
listed AS (
  SELECT record_id, store_id, 'listed' AS source, 'fullcontact.details.interests[' || i || ']' AS path, regexp_replace(x ->> '$', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS label
  FROM le WHERE json_type(x) = 'VARCHAR' AND regexp_replace(x ->> '$', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') <> ''
  UNION ALL
  SELECT record_id, store_id, 'listed', 'fullcontact.details.interests[' || i || '].name', regexp_replace(x ->> '$.name', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g')
  FROM le WHERE json_type(x) = 'OBJECT' AND json_type(x, '$.name') = 'VARCHAR' AND regexp_replace(x ->> '$.name', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') <> ''),
niche AS (SELECT record_id, store_id, 'niche' AS source, 'fullcontact.details.demographics.enthusiasts.niches' AS path,
                 regexp_replace(d ->> '$.fullcontact.details.demographics.enthusiasts.niches', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') AS label
          FROM d2 WHERE json_type(d, '$.fullcontact.details.demographics.enthusiasts.niches') = 'VARCHAR'
                    AND regexp_replace(d ->> '$.fullcontact.details.demographics.enthusiasts.niches', '^[\s\x0B\x{85}\x1C-\x1F\p{Z}]+|[\s\x0B\x{85}\x1C-\x1F\p{Z}]+$', '', 'g') <> ''),
signals AS (SELECT * FROM survey UNION ALL SELECT * FROM trend UNION ALL SELECT * FROM listed UNION ALL SELECT * FROM niche),
ss AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS store_id, source, label FROM signals
       UNION ALL SELECT 'store', store_id, source, label FROM signals WHERE store_id IS NOT NULL)
SELECT scope, store_id, label, count(*) AS mentions FROM ss GROUP BY scope, store_id, label
