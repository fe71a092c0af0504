-- Per non-null silver country: rounded averages, player count, the ten title
-- counts and the blitz leader (highest rating, nulls last, smallest username).
WITH silver AS (
{{players_silver}}
),
c AS (SELECT * FROM silver WHERE country IS NOT NULL),
leader AS (
    SELECT country, username AS top_player_name, CAST(blitz_lastRating AS INTEGER) AS top_player_elo
    FROM (SELECT *, row_number() OVER (PARTITION BY country
                                       ORDER BY blitz_lastRating DESC NULLS LAST, username ASC) AS rn FROM c)
    WHERE rn = 1
),
agg AS (
    SELECT country,
           round(avg(blitz_lastRating), 1) AS avg_blitz_rating,
           round(avg(rapid_LastRating), 1) AS avg_rapid_rating,
           CAST(count(player_id) AS BIGINT) AS total_players,
           CAST(count(*) FILTER (title = 'GM') AS BIGINT) AS count_GM,
           CAST(count(*) FILTER (title = 'IM') AS BIGINT) AS count_IM,
           CAST(count(*) FILTER (title = 'FM') AS BIGINT) AS count_FM,
           CAST(count(*) FILTER (title = 'CM') AS BIGINT) AS count_CM,
           CAST(count(*) FILTER (title = 'NM') AS BIGINT) AS count_NM,
           CAST(count(*) FILTER (title = 'WGM') AS BIGINT) AS count_WGM,
           CAST(count(*) FILTER (title = 'WIM') AS BIGINT) AS count_WIM,
           CAST(count(*) FILTER (title = 'WFM') AS BIGINT) AS count_WFM,
           CAST(count(*) FILTER (title = 'WCM') AS BIGINT) AS count_WCM,
           CAST(count(*) FILTER (title = 'WNM') AS BIGINT) AS count_WNM
    FROM c GROUP BY country
)
SELECT agg.*, leader.top_player_name, leader.top_player_elo FROM agg JOIN leader USING (country)
