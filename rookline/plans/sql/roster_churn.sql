-- Roster members joining and leaving between consecutive runs of each title.
WITH m AS ({{roster_members}}),
g AS (SELECT run_id, roster_title, lag(run_id) OVER (PARTITION BY roster_title ORDER BY run_id) AS prev_run
      FROM (SELECT DISTINCT run_id, roster_title FROM roster_docs)),
s AS (SELECT DISTINCT run_id, roster_title, username FROM m WHERE username IS NOT NULL)
SELECT g.run_id, g.roster_title,
       CAST((SELECT count(*) FROM s WHERE s.run_id = g.run_id AND s.roster_title = g.roster_title) AS BIGINT) AS members,
       CAST((SELECT count(*) FROM s WHERE s.run_id = g.run_id AND s.roster_title = g.roster_title
             AND NOT EXISTS (SELECT 1 FROM s p WHERE p.run_id = g.prev_run AND p.roster_title = g.roster_title AND p.username = s.username)) AS BIGINT) AS joined,
       CAST((SELECT count(*) FROM s p WHERE p.run_id = g.prev_run AND p.roster_title = g.roster_title
             AND NOT EXISTS (SELECT 1 FROM s c WHERE c.run_id = g.run_id AND c.roster_title = g.roster_title AND c.username = p.username)) AS BIGINT) AS "left"
FROM g
