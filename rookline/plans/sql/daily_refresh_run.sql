-- Country summary over the rows of the runs that count up to the latest run date.
WITH eff AS (SELECT run_id FROM (SELECT run_id, row_number() OVER (PARTITION BY run_date ORDER BY started_at DESC, run_id DESC) AS rn
                                 FROM crawl_runs) WHERE rn = 1),
profiles AS (SELECT * FROM profiles WHERE run_id IN (SELECT run_id FROM eff)),
stats_snapshots AS (SELECT * FROM stats_snapshots WHERE run_id IN (SELECT run_id FROM eff))
SELECT * FROM ({{country_summary}})
