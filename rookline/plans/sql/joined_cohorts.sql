-- Current players by UTC join year and title, with follower totals.
WITH d AS ({{player_directory}})
SELECT CAST(year(joined_date) AS INTEGER) AS join_year, title, CAST(count(*) AS BIGINT) AS players,
       CAST(coalesce(sum(followers), 0) AS BIGINT) AS followers, max(followers) AS max_followers
FROM d GROUP BY 1, title
