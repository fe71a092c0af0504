-- Leader and runner-up blitz rating per non-null country.
WITH silver AS ({{players_silver}}),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY blitz_lastRating DESC NULLS LAST,
                                   username ASC NULLS LAST, player_id ASC NULLS LAST) AS rk
      FROM silver WHERE country IS NOT NULL)
SELECT country,
       max(username) FILTER (WHERE rk = 1) AS top_player_name,
       max(player_id) FILTER (WHERE rk = 1) AS top_player_id,
       CAST(max(blitz_lastRating) FILTER (WHERE rk = 1) AS INTEGER) AS top_player_elo,
       CAST(max(blitz_lastRating) FILTER (WHERE rk = 2) AS INTEGER) AS runner_up_elo
FROM r GROUP BY country
