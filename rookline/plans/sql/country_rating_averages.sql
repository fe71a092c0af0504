-- Rounded mean ratings, player count and rated counts per country (null country included).
WITH silver AS ({{players_silver}})
SELECT country,
       round(avg(blitz_lastRating), 1) AS avg_blitz_rating,
       round(avg(rapid_LastRating), 1) AS avg_rapid_rating,
       CAST(count(player_id) AS BIGINT) AS total_players,
       CAST(count(blitz_lastRating) AS BIGINT) AS rated_blitz,
       CAST(count(rapid_LastRating) AS BIGINT) AS rated_rapid
FROM silver GROUP BY country
