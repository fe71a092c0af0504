-- Players, rounded mean and best ratings per title.
WITH silver AS ({{players_silver}})
SELECT title, CAST(count(*) AS BIGINT) AS players,
       round(avg(blitz_lastRating), 1) AS avg_blitz_rating,
       round(avg(rapid_LastRating), 1) AS avg_rapid_rating,
       max(blitz_lastRating) AS max_blitz_rating,
       max(rapid_LastRating) AS max_rapid_rating
FROM silver GROUP BY title
