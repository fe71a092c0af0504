-- Successful stats bodies as snapshots stamped with the requested username.
WITH r AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM responses),
ok AS (SELECT * FROM r WHERE endpoint = 'stats' AND status = 200 AND b <> '' AND json_valid(b) AND json_type(b) = 'OBJECT')
SELECT request_id, run_id, request_key AS username, CAST(floor(epoch(fetched_at)) AS BIGINT) AS snapshot_ts,
  CASE WHEN json_type(b, '$.chess_blitz.last.rating') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.chess_blitz.last.rating') AS BIGINT) END AS blitz_last_rating,
  CASE WHEN json_type(b, '$.chess_blitz.best.rating') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.chess_blitz.best.rating') AS BIGINT) END AS blitz_best_rating,
  CASE WHEN json_type(b, '$.chess_rapid.last.rating') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.chess_rapid.last.rating') AS BIGINT) END AS rapid_last_rating,
  CASE WHEN json_type(b, '$.chess_rapid.best.rating') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.chess_rapid.best.rating') AS BIGINT) END AS rapid_best_rating,
  CASE WHEN json_type(b, '$.fide') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.fide') AS BIGINT) END AS fide
FROM ok
