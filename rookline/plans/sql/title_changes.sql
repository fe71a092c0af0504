-- Title changes between consecutive fetches of each player (null titles skipped).
WITH d AS (SELECT DISTINCT player_id, fetched_at, run_id, title FROM profiles WHERE player_id IS NOT NULL AND title IS NOT NULL),
l AS (SELECT *, lag(title) OVER (PARTITION BY player_id ORDER BY fetched_at, run_id, title) AS old_title FROM d)
SELECT player_id, fetched_at AS changed_at, run_id, old_title, title AS new_title FROM l WHERE old_title <> title
