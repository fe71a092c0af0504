-- Sample sd and largest absolute blitz change per username (3+ rated snapshots).
WITH h AS ({{rating_history}}),
l AS (SELECT username, blitz_last - lag(blitz_last) OVER (PARTITION BY username ORDER BY snapshot_time) AS ch
      FROM h WHERE blitz_last IS NOT NULL AND snapshot_time IS NOT NULL)
SELECT username, CAST(count(*) AS BIGINT) AS snapshots, stddev_samp(ch) AS change_sd, max(abs(ch)) AS max_abs_change
FROM l GROUP BY username HAVING count(*) >= 3
