-- Per username, the runs with a fetched profile but no landed stats.
WITH p AS (SELECT DISTINCT username, run_id FROM profiles WHERE username <> ''),
s AS (SELECT DISTINCT username, run_id, true AS landed FROM stats_snapshots)
SELECT username, count(*) AS profiled_runs, count(*) FILTER (landed IS NULL) AS gap_runs,
       list(run_id ORDER BY run_id) FILTER (landed IS NULL) AS gap_run_ids
FROM p LEFT JOIN s USING (username, run_id) GROUP BY username HAVING gap_runs > 0
