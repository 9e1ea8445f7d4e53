-- Three interests per scope with mean >= 6 and at least 100 users, by mean.
WITH base AS (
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
  SELECT * FROM scores
),
rows_all AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS store_id, count(*) AS rows FROM matches_a
             UNION ALL SELECT 'store', external_store_id, count(*) FROM matches_a WHERE external_store_id IS NOT NULL GROUP BY external_store_id),
s AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS store_id, interest, score FROM base
      UNION ALL SELECT 'store', store_id, interest, score FROM base WHERE store_id IS NOT NULL),
st AS (SELECT scope, store_id, interest, count(*) AS users, avg(score) AS mean_score,
              count(*) FILTER (WHERE score >= 7) AS high,
              count(*) FILTER (WHERE score >= 4 AND score < 7) AS moderate,
              count(*) FILTER (WHERE score < 4) AS low,
              count(*) * avg(score) AS weighted_score
       FROM s GROUP BY scope, store_id, interest),
r AS (SELECT *, row_number() OVER (PARTITION BY scope, store_id ORDER BY mean_score DESC, interest ASC) AS rank FROM st WHERE mean_score >= 6 AND users >= 100)
SELECT scope, store_id, CAST(rank AS INTEGER) AS rank, interest, users, mean_score FROM r WHERE rank <= 3
