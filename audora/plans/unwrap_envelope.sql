-- Which optional wrappers each vendor A payload has, and how many attribute keys it carries.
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
       CASE WHEN NOT a_ok THEN 'none'
            WHEN has_doc AND has_attr THEN 'document.attributes'
            WHEN has_doc THEN 'document'
            WHEN has_attr THEN 'attributes'
            ELSE 'bare' END AS envelope,
       CAST(CASE WHEN a_ok THEN len(json_keys(a0)) ELSE 0 END AS BIGINT) AS attribute_keys
FROM e
