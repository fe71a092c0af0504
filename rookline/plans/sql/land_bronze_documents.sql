-- Landed documents: status 200 and a body that is one JSON object.
WITH r AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM responses),
ok AS (SELECT * FROM r WHERE status = 200 AND b <> '' AND json_valid(b) AND json_type(b) = 'OBJECT')
SELECT request_id, run_id, endpoint, request_key, fetched_at,
       CASE WHEN endpoint <> 'titled' THEN request_key END AS username,
       CASE WHEN endpoint = 'titled' THEN request_key
            WHEN json_type(b, '$.title') = 'VARCHAR' THEN json_extract_string(b, '$.title') END AS title,
       CASE WHEN endpoint = 'titled' THEN CAST(coalesce(json_array_length(b, '$.players'), 0) AS INTEGER) END AS n_players
FROM ok
