-- Responses that yield no document, with the reason.
WITH r AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM responses)
SELECT request_id, run_id, endpoint, request_key, status,
       CASE WHEN status <> 200 THEN 'http_status'
            WHEN body IS NULL OR b = '' THEN 'empty_body'
            ELSE 'malformed_json' END AS reason
FROM r
WHERE status <> 200 OR body IS NULL OR b = '' OR NOT (CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END)
