-- Current players by account status and title.
WITH d AS ({{player_directory}})
SELECT status, title, CAST(count(*) AS BIGINT) AS players, CAST(count(*) FILTER (is_streamer) AS BIGINT) AS streamers
FROM d GROUP BY status, title
