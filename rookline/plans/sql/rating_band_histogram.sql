-- Players per 100-point band of last blitz and rapid ratings.
WITH silver AS ({{players_silver}})
SELECT 'blitz' AS mode, CAST(floor(blitz_lastRating / 100) * 100 AS BIGINT) AS band_start, CAST(count(*) AS BIGINT) AS players
FROM silver WHERE blitz_lastRating IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'rapid', CAST(floor(rapid_LastRating / 100) * 100 AS BIGINT), CAST(count(*) AS BIGINT)
FROM silver WHERE rapid_LastRating IS NOT NULL GROUP BY 2
