-- Gold-style summary per continent ('Unknown' for unmatched codes).
WITH silver AS ({{players_silver}}),
c AS (SELECT s.*, coalesce(k.continent, 'Unknown') AS continent
      FROM silver s LEFT JOIN countries k ON s.country = k.country_code WHERE s.country IS NOT NULL),
leader AS (SELECT continent, username AS top_player_name, CAST(blitz_lastRating AS INTEGER) AS top_player_elo
           FROM (SELECT *, row_number() OVER (PARTITION BY continent ORDER BY blitz_lastRating DESC NULLS LAST, username ASC) rn FROM c)
           WHERE rn = 1)
SELECT continent, CAST(count(DISTINCT country) AS BIGINT) AS countries, CAST(count(player_id) AS BIGINT) AS total_players,
       round(avg(blitz_lastRating), 1) AS avg_blitz_rating, round(avg(rapid_LastRating), 1) AS avg_rapid_rating,
       any_value(top_player_name) AS top_player_name, any_value(top_player_elo) AS top_player_elo
FROM c JOIN leader USING (continent) GROUP BY continent
