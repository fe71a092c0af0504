-- Percent rank of last blitz rating within each title.
WITH silver AS ({{players_silver}})
SELECT player_id, username, title, blitz_lastRating,
       CAST(percent_rank() OVER (PARTITION BY title ORDER BY blitz_lastRating) AS DOUBLE) AS pct_rank
FROM silver WHERE title IS NOT NULL AND blitz_lastRating IS NOT NULL
