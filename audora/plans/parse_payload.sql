-- Parse status of every payload of both vendors; vendor B decodes a JSON string payload once more.
WITH b AS (
  SELECT record_id, response_json AS raw,
         CASE WHEN json_valid(response_json) AND json_type(response_json) = 'VARCHAR'
              THEN CAST(response_json AS JSON) ->> '$' END AS inner_text
  FROM matches_b)
SELECT 'A' AS vendor, record_id,
       CASE WHEN response_json IS NULL THEN 'null'
            WHEN NOT json_valid(response_json) THEN 'malformed'
            WHEN json_type(response_json) <> 'OBJECT' THEN 'not_object'
            ELSE 'ok' END AS parse_status
FROM matches_a
UNION ALL
SELECT 'B', record_id,
       CASE WHEN raw IS NULL THEN 'null'
            WHEN NOT json_valid(raw) THEN 'malformed'
            WHEN inner_text IS NOT NULL AND NOT json_valid(inner_text) THEN 'malformed'
            WHEN inner_text IS NOT NULL AND json_type(inner_text) <> 'OBJECT' THEN 'not_object'
            WHEN inner_text IS NULL AND json_type(raw) <> 'OBJECT' THEN 'not_object'
            ELSE 'ok' END
FROM b
