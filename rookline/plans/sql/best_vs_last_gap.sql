-- Silver players with blitz gap >= 200 below best, or last above best.
WITH silver AS ({{players_silver}})
SELECT player_id, username, blitz_BestRating, blitz_lastRating, blitz_BestRating - blitz_lastRating AS gap,
       CASE WHEN blitz_BestRating - blitz_lastRating >= 200 THEN 'far_below_best' ELSE 'last_above_best' END AS flag
FROM silver
WHERE blitz_BestRating IS NOT NULL AND blitz_lastRating IS NOT NULL
  AND (blitz_BestRating - blitz_lastRating >= 200 OR blitz_BestRating - blitz_lastRating < 0)
