-- Profile bodies parsed with the declared field types.
WITH r AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM responses),
ok AS (SELECT * FROM r WHERE endpoint = 'player' AND status = 200 AND b <> '' AND json_valid(b) AND json_type(b) = 'OBJECT')
SELECT request_id, run_id,
  CASE WHEN json_type(b, '$.player_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.player_id') AS BIGINT) END AS player_id,
  CASE WHEN json_type(b, '$.username') = 'VARCHAR' THEN json_extract_string(b, '$.username') END AS username,
  CASE WHEN json_type(b, '$.title') = 'VARCHAR' THEN json_extract_string(b, '$.title') END AS title,
  CASE WHEN json_type(b, '$.country') = 'VARCHAR' THEN json_extract_string(b, '$.country') END AS country,
  CASE WHEN json_type(b, '$.followers') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.followers') AS BIGINT) END AS followers,
  CASE WHEN json_type(b, '$.status') = 'VARCHAR' THEN json_extract_string(b, '$.status') END AS status,
  CASE WHEN json_type(b, '$.joined') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.joined') AS BIGINT) END AS joined,
  CASE WHEN json_type(b, '$.last_online') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.last_online') AS BIGINT) END AS last_online,
  CASE WHEN json_type(b, '$.is_streamer') = 'BOOLEAN' THEN CAST(json_extract(b, '$.is_streamer') AS BOOLEAN) END AS is_streamer
FROM ok
