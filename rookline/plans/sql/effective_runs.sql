-- The run that counts for each run date.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY started_at DESC, run_id DESC) AS rn FROM crawl_runs)
SELECT c.run_date, c.run_id, c.state, c.started_at,
       coalesce((SELECT list_sort(list(o.run_id)) FROM crawl_runs o WHERE o.run_date = c.run_date AND o.run_id <> c.run_id), []::BIGINT[]) AS replaced_runs,
       c.state = 'success' AS is_complete
FROM r c WHERE rn = 1
