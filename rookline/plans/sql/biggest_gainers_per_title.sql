-- Top ten blitz gainers per roster title.
WITH h AS ({{rating_history}}),
r AS (SELECT * FROM h WHERE blitz_last IS NOT NULL AND snapshot_time IS NOT NULL),
s AS (SELECT username, arg_min(blitz_last, snapshot_time) AS first_rating, arg_max(blitz_last, snapshot_time) AS last_rating,
             max(snapshot_time) AS last_time FROM r GROUP BY username),
t AS (SELECT username, snapshot_time, max(roster_title) AS roster_title FROM ({{stats_timed}}) GROUP BY 1, 2),
g AS (SELECT s.username, t.roster_title, s.last_rating - s.first_rating AS gain, s.first_rating, s.last_rating
      FROM s JOIN t ON s.username = t.username AND s.last_time = t.snapshot_time),
k AS (SELECT *, row_number() OVER (PARTITION BY roster_title ORDER BY gain DESC, username ASC) AS rk FROM g)
SELECT roster_title, CAST(rk AS INTEGER) AS rank, username, gain, first_rating, last_rating FROM k WHERE rk <= 10
