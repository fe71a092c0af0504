-- The ten best blitz players per non-null country.
WITH silver AS ({{players_silver}}),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY blitz_lastRating DESC NULLS LAST,
                                   username ASC NULLS LAST, player_id ASC NULLS LAST) AS rk
      FROM silver WHERE country IS NOT NULL)
SELECT country, CAST(rk AS INTEGER) AS rank, username, player_id, blitz_lastRating FROM r WHERE rk <= 10
