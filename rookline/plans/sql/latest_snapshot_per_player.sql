-- Newest distinct stats row per username, with its distinct-row count.
WITH d AS (SELECT DISTINCT * FROM stats_snapshots),
t AS (SELECT username, coalesce(snapshot_ts, try_cast(nullif(regexp_extract(source_file, '_([0-9]+)\.json$', 1), '') AS BIGINT)) AS snapshot_time,
             run_id, chess_blitz.last.rating AS blitz_last, chess_rapid.last.rating AS rapid_last,
             chess_bullet.last.rating AS bullet_last, fide FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY snapshot_time DESC NULLS LAST, run_id DESC NULLS LAST,
              blitz_last ASC NULLS LAST, rapid_last ASC NULLS LAST, bullet_last ASC NULLS LAST, fide ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY username) AS snapshots FROM t)
SELECT username, snapshot_time, run_id, blitz_last, rapid_last, bullet_last, fide, CAST(snapshots AS BIGINT) AS snapshots
FROM r WHERE rn = 1
