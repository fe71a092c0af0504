-- Silver players more than three population standard deviations from their title mean.
WITH silver AS ({{players_silver}}),
r AS (SELECT * FROM silver WHERE title IS NOT NULL AND blitz_lastRating IS NOT NULL),
m AS (SELECT title, avg(blitz_lastRating) AS mu, stddev_pop(blitz_lastRating) AS sd FROM r GROUP BY title)
SELECT player_id, username, title, blitz_lastRating, (blitz_lastRating - mu) / sd AS z
FROM r JOIN m USING (title) WHERE sd > 0 AND abs((blitz_lastRating - mu) / sd) > 3
