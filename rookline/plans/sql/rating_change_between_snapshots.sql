-- Blitz and rapid change between consecutive snapshots of each username.
WITH h AS ({{rating_history}}),
l AS (SELECT username, snapshot_time,
             lag(snapshot_time) OVER w AS prev_snapshot_time,
             blitz_last - lag(blitz_last) OVER w AS blitz_change,
             rapid_last - lag(rapid_last) OVER w AS rapid_change
      FROM h WHERE snapshot_time IS NOT NULL WINDOW w AS (PARTITION BY username ORDER BY snapshot_time))
SELECT * FROM l WHERE prev_snapshot_time IS NOT NULL
