-- Stats snapshots with their resolved capture time.
SELECT *, coalesce(snapshot_ts, try_cast(nullif(regexp_extract(source_file, '_([0-9]+)\.json$', 1), '') AS BIGINT)) AS snapshot_time
FROM stats_snapshots
