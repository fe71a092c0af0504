-- Per roster title, how many newest snapshots carry each mode.
WITH d AS (SELECT DISTINCT * FROM stats_snapshots),
t AS (SELECT *, coalesce(snapshot_ts, try_cast(nullif(regexp_extract(source_file, '_([0-9]+)\.json$', 1), '') AS BIGINT)) AS snapshot_time FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY snapshot_time DESC NULLS LAST, run_id DESC NULLS LAST,
              chess_blitz.last.rating ASC NULLS LAST, chess_rapid.last.rating ASC NULLS LAST,
              chess_bullet.last.rating ASC NULLS LAST, fide ASC NULLS LAST, roster_title ASC NULLS LAST,
              source_file ASC NULLS LAST, snapshot_ts ASC NULLS LAST) AS rn FROM t)
SELECT roster_title, CAST(count(*) AS BIGINT) AS players,
       CAST(count(*) FILTER (chess_blitz IS NOT NULL) AS BIGINT) AS with_blitz,
       CAST(count(*) FILTER (chess_rapid IS NOT NULL) AS BIGINT) AS with_rapid,
       CAST(count(*) FILTER (chess_bullet IS NOT NULL) AS BIGINT) AS with_bullet,
       CAST(count(*) FILTER (chess_blitz IS NOT NULL AND chess_rapid IS NOT NULL AND chess_bullet IS NOT NULL) AS BIGINT) AS all_three
FROM r WHERE rn = 1 GROUP BY roster_title
