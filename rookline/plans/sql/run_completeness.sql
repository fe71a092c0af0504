-- What each crawl run landed per layer and how many requests failed.
SELECT r.run_id, r.run_date, r.state, r.started_at,
  CAST((SELECT count(*) FROM roster_docs d WHERE d.run_id = r.run_id) AS BIGINT) AS roster_docs,
  CAST(coalesce((SELECT sum(coalesce(len(players), 0)) FROM roster_docs d WHERE d.run_id = r.run_id), 0) AS BIGINT) AS roster_entries,
  CAST((SELECT count(*) FROM profiles p WHERE p.run_id = r.run_id) AS BIGINT) AS profile_rows,
  CAST((SELECT count(*) FROM stats_snapshots s WHERE s.run_id = r.run_id) AS BIGINT) AS stats_rows,
  CAST((SELECT count(*) FROM ({{stats_timed}}) s WHERE s.run_id = r.run_id AND s.snapshot_time < epoch(r.started_at)) AS BIGINT) AS late_stats_rows,
  CAST((SELECT count(*) FROM responses q WHERE q.run_id = r.run_id) AS BIGINT) AS requests,
  CAST((SELECT count(*) FROM responses q WHERE q.run_id = r.run_id AND q.status <> 200) AS BIGINT) AS failed_requests
FROM crawl_runs r
