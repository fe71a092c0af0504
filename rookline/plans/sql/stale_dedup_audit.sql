-- Players whose distinct joined rows carry two or more blitz ratings.
WITH j AS (SELECT DISTINCT p.*, s.chess_blitz AS sb, s.chess_rapid AS sr, s.chess_bullet AS su, s.run_id AS srun,
                  s.roster_title AS stitle, s.source_file, s.snapshot_ts, s.fide
           FROM profiles p JOIN stats_snapshots s ON p.username = s.username WHERE p.player_id IS NOT NULL),
silver AS ({{players_silver}})
SELECT j.player_id, CAST(count(*) AS BIGINT) AS candidates, CAST(count(DISTINCT sb.last.rating) AS BIGINT) AS distinct_ratings,
       any_value(silver.blitz_lastRating) AS newest_rating, min(sb.last.rating) AS min_rating, max(sb.last.rating) AS max_rating
FROM j LEFT JOIN silver ON j.player_id = silver.player_id
GROUP BY j.player_id HAVING count(DISTINCT sb.last.rating) >= 2
