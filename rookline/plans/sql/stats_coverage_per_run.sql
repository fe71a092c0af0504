-- Share of a run's profiled usernames whose stats landed in the same run.
WITH runs AS (SELECT DISTINCT run_id FROM profiles),
n AS (SELECT DISTINCT run_id, username FROM profiles WHERE username IS NOT NULL AND username <> ''),
s AS (SELECT DISTINCT run_id, username FROM stats_snapshots),
c AS (SELECT n.run_id, count(*) AS profiled, count(s.username) AS with_stats FROM n LEFT JOIN s USING (run_id, username) GROUP BY 1)
SELECT run_id, CAST(coalesce(profiled, 0) AS BIGINT) AS profiled, CAST(coalesce(with_stats, 0) AS BIGINT) AS with_stats,
       CASE WHEN coalesce(profiled, 0) > 0 THEN with_stats / profiled END AS coverage
FROM runs LEFT JOIN c USING (run_id)
