-- Distinct snapshots and distinct players per UTC capture day.
WITH d AS (SELECT DISTINCT * FROM stats_snapshots),
t AS (SELECT username, DATE '1970-01-01' + CAST(floor(coalesce(snapshot_ts,
        try_cast(nullif(regexp_extract(source_file, '_([0-9]+)\.json$', 1), '') AS BIGINT)) / 86400) AS INTEGER) AS day FROM d)
SELECT day, CAST(count(*) AS BIGINT) AS snapshots, CAST(count(DISTINCT username) AS BIGINT) AS players FROM t GROUP BY day
