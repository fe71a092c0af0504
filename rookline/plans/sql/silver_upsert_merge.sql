-- Silver after merging the latest run: a full rebuild over all runs up to it.
WITH profiles AS (SELECT * FROM profiles WHERE run_id <= (SELECT max(run_id) FROM crawl_runs)),
stats_snapshots AS (SELECT * FROM stats_snapshots WHERE run_id <= (SELECT max(run_id) FROM crawl_runs))
SELECT * FROM ({{players_silver}})
