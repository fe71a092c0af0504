-- One row per (username, snapshot time) with the late-landing flag.
WITH t AS (SELECT username, coalesce(snapshot_ts, try_cast(nullif(regexp_extract(source_file, '_([0-9]+)\.json$', 1), '') AS BIGINT)) AS snapshot_time,
                  run_id, chess_blitz.last.rating AS blitz_last, chess_rapid.last.rating AS rapid_last,
                  chess_bullet.last.rating AS bullet_last FROM stats_snapshots),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY username, snapshot_time ORDER BY run_id DESC NULLS LAST,
                       blitz_last ASC NULLS LAST, rapid_last ASC NULLS LAST, bullet_last ASC NULLS LAST) AS rn FROM t) WHERE rn = 1),
runs AS ({{run_intervals}})
SELECT p.username, p.snapshot_time, p.run_id, p.blitz_last, p.rapid_last, p.bullet_last,
       p.run_id IS DISTINCT FROM (SELECT r.run_id FROM runs r WHERE r.start_s <= p.snapshot_time
                                  AND (r.next_start_s IS NULL OR p.snapshot_time < r.next_start_s)) AS late
FROM p
