-- Five most followed current players per country.
WITH d AS ({{player_directory}}),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY followers DESC NULLS LAST, username ASC NULLS LAST,
                                   player_id ASC NULLS LAST) AS rk FROM d WHERE country IS NOT NULL)
SELECT country, CAST(rk AS INTEGER) AS rank, player_id, username, followers FROM r WHERE rk <= 5
