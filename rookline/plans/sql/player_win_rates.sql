-- Games and score rate per mode from each username's newest snapshot.
WITH d AS (SELECT DISTINCT * FROM stats_snapshots),
t AS (SELECT *, coalesce(snapshot_ts, try_cast(nullif(regexp_extract(source_file, '_([0-9]+)\.json$', 1), '') AS BIGINT)) AS snapshot_time FROM d),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY snapshot_time DESC NULLS LAST, run_id DESC NULLS LAST,
              chess_blitz.last.rating ASC NULLS LAST, chess_rapid.last.rating ASC NULLS LAST,
              chess_bullet.last.rating ASC NULLS LAST, fide ASC NULLS LAST, roster_title ASC NULLS LAST,
              source_file ASC NULLS LAST, snapshot_ts ASC NULLS LAST) AS rn FROM t) WHERE rn = 1),
g AS (SELECT username,
        chess_blitz.record.win + chess_blitz.record.loss + chess_blitz.record.draw AS bg, chess_blitz.record.win AS bw, chess_blitz.record.draw AS bd,
        chess_rapid.record.win + chess_rapid.record.loss + chess_rapid.record.draw AS rg, chess_rapid.record.win AS rw, chess_rapid.record.draw AS rd,
        chess_bullet.record.win + chess_bullet.record.loss + chess_bullet.record.draw AS ug, chess_bullet.record.win AS uw, chess_bullet.record.draw AS ud
      FROM r)
SELECT username,
       bg AS blitz_games, CASE WHEN bg <> 0 THEN (bw + 0.5 * bd) / bg END AS blitz_score,
       rg AS rapid_games, CASE WHEN rg <> 0 THEN (rw + 0.5 * rd) / rg END AS rapid_score,
       ug AS bullet_games, CASE WHEN ug <> 0 THEN (uw + 0.5 * ud) / ug END AS bullet_score
FROM g
