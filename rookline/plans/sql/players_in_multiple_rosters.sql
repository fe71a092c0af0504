-- Usernames listed under two or more titles in one run.
WITH m AS ({{roster_members}})
SELECT run_id, username, list_sort(list(DISTINCT roster_title)) AS titles, CAST(count(DISTINCT roster_title) AS INTEGER) AS n_titles
FROM m WHERE username IS NOT NULL GROUP BY run_id, username HAVING count(DISTINCT roster_title) >= 2
