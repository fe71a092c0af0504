-- Streamers, their followers and the most followed streamer per country.
WITH d AS ({{player_directory}}),
s AS (SELECT * FROM d WHERE country IS NOT NULL),
top AS (SELECT country, username AS top_streamer FROM
          (SELECT *, row_number() OVER (PARTITION BY country ORDER BY followers DESC NULLS LAST, username ASC NULLS LAST) AS rn
           FROM s WHERE coalesce(is_streamer, false)) WHERE rn = 1)
SELECT country, CAST(count(*) AS BIGINT) AS players, CAST(count(*) FILTER (coalesce(is_streamer, false)) AS BIGINT) AS streamers,
       CAST(coalesce(sum(followers) FILTER (WHERE coalesce(is_streamer, false)), 0) AS BIGINT) AS streamer_followers,
       any_value(top.top_streamer) AS top_streamer
FROM s LEFT JOIN top USING (country) GROUP BY country
