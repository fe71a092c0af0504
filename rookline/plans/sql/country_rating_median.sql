-- Exact median last blitz rating per non-null country.
WITH silver AS ({{players_silver}})
SELECT country, CAST(count(blitz_lastRating) AS BIGINT) AS rated,
       CAST(median(blitz_lastRating) AS DOUBLE) AS median_blitz
FROM silver WHERE country IS NOT NULL GROUP BY country
