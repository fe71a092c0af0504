-- Stats usernames no profile carries exactly, with a case-insensitive match flag.
WITH d AS (SELECT DISTINCT * FROM stats_snapshots),
n AS (SELECT username, CAST(count(*) AS BIGINT) AS snapshots FROM d GROUP BY username),
p AS (SELECT DISTINCT username FROM profiles WHERE username IS NOT NULL)
SELECT n.username, n.snapshots, lower(n.username) IN (SELECT lower(username) FROM p) AS case_match
FROM n WHERE n.username NOT IN (SELECT username FROM p)
