-- Validity interval of each crawl run, in epoch seconds (ties to the greater run_id).
WITH s AS (SELECT epoch(started_at)::BIGINT AS start_s, max(run_id) AS run_id FROM crawl_runs GROUP BY 1)
SELECT run_id, start_s, lead(start_s) OVER (ORDER BY start_s) AS next_start_s FROM s
