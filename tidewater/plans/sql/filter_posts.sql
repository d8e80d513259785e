-- With no keyword, language, box or limit given, every valid feed payload passes.
WITH p AS (
  SELECT received_at, payload FROM post_json
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), v AS (
  SELECT received_at, payload,
         json_type(payload, '$.id') AS id_type,
         CASE WHEN json_type(payload, '$.full_text') = 'VARCHAR' THEN json_extract_string(payload, '$.full_text')
              WHEN json_type(payload, '$.text') = 'VARCHAR' THEN json_extract_string(payload, '$.text') END AS text
  FROM p
)
SELECT received_at, json_extract(payload, '$.id')::BIGINT AS tweet_id,
       coalesce(json_extract_string(payload, '$.created_at'), '') AS created_at,
       coalesce(json_extract_string(payload, '$.user.screen_name'), '') AS screen_name,
       text, json_extract_string(payload, '$.lang') AS lang,
       coalesce(json_extract_string(payload, '$.entities.hashtags[*].text'), []::VARCHAR[]) AS hashtags,
       json_extract(payload, '$.coordinates.coordinates[0]')::DOUBLE AS lon,
       json_extract(payload, '$.coordinates.coordinates[1]')::DOUBLE AS lat
FROM v WHERE id_type IN ('BIGINT', 'UBIGINT') AND text IS NOT NULL
