-- The ten countries with the most grandmasters in the country summary.
WITH gold AS ({{country_summary}})
SELECT CAST(row_number() OVER (ORDER BY count_GM DESC, total_players DESC, country ASC) AS INTEGER) AS rank,
       country, count_GM, total_players, avg_blitz_rating
FROM gold ORDER BY rank LIMIT 10
