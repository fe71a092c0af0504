-- Exactly repeated rows in the landed profile and stats tables.
WITH p AS (SELECT count(*) AS c FROM (SELECT p FROM profiles p) GROUP BY p),
s AS (SELECT count(*) AS c FROM (SELECT s FROM stats_snapshots s) GROUP BY s)
SELECT 'profiles' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies, CAST(count(*) FILTER (c > 1) AS BIGINT) AS repeated_groups FROM p
UNION ALL
SELECT 'stats_snapshots', CAST(sum(c) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(c) - count(*) AS BIGINT),
       CAST(count(*) FILTER (c > 1) AS BIGINT) FROM s
