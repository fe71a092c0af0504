-- Mean blitz rating per UTC day and roster title, one reading per player and day.
WITH t AS (SELECT username, run_id, roster_title, snapshot_time,
                  DATE '1970-01-01' + CAST(floor(snapshot_time / 86400) AS INTEGER) AS day,
                  chess_blitz.last.rating AS blitz FROM ({{stats_timed}})),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY username, day ORDER BY snapshot_time DESC NULLS LAST,
                       run_id DESC NULLS LAST, roster_title ASC NULLS LAST, blitz ASC NULLS LAST) AS rn FROM t) WHERE rn = 1)
SELECT day, roster_title, CAST(count(*) AS BIGINT) AS players, avg(blitz) AS avg_blitz
FROM k WHERE blitz IS NOT NULL GROUP BY day, roster_title
