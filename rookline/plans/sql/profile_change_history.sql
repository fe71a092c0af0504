-- Versioned history of each player's username, title, country and status.
WITH d AS (SELECT DISTINCT player_id, fetched_at, run_id, username, title,
                  CASE WHEN country IS NULL THEN NULL ELSE string_split(country, '/')[-1] END AS country, status
           FROM profiles WHERE player_id IS NOT NULL),
l AS (SELECT *, row_number() OVER w AS rn,
             lag(username) OVER w AS pu, lag(title) OVER w AS pt, lag(country) OVER w AS pc, lag(status) OVER w AS ps
      FROM d WINDOW w AS (PARTITION BY player_id ORDER BY fetched_at, run_id, username ASC NULLS LAST, title ASC NULLS LAST,
                          country ASC NULLS LAST, status ASC NULLS LAST)),
s AS (SELECT * FROM l WHERE rn = 1 OR pu IS DISTINCT FROM username OR pt IS DISTINCT FROM title
                         OR pc IS DISTINCT FROM country OR ps IS DISTINCT FROM status)
SELECT player_id, CAST(row_number() OVER w AS INTEGER) AS version, username, title, country, status,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, lead(fetched_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY player_id ORDER BY rn)
