-- Players last online 30+ whole days before the latest fetch time.
WITH d AS ({{player_directory_full}}),
t AS (SELECT CAST(epoch(max(fetched_at)) AS BIGINT) AS t FROM profiles)
SELECT d.player_id, d.username, d.title, d.status, CAST(floor((t.t - d.last_online_epoch) / 86400) AS BIGINT) AS days_inactive
FROM d, t
WHERE d.last_online_epoch IS NOT NULL AND floor((t.t - d.last_online_epoch) / 86400) >= 30
