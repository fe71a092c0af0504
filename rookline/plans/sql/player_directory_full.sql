-- Latest fetched profile per non-null player_id, cleaned, with its last_online epoch.
WITH d AS (SELECT DISTINCT * FROM profiles WHERE player_id IS NOT NULL),
c AS (SELECT player_id, run_id, username, title,
             CASE WHEN country IS NULL THEN NULL ELSE string_split(country, '/')[-1] END AS country,
             followers, status,
             DATE '1970-01-01' + CAST(floor(joined / 86400) AS INTEGER) AS joined_date,
             DATE '1970-01-01' + CAST(floor(last_online / 86400) AS INTEGER) AS last_online_date,
             is_streamer, fetched_at, last_online AS last_online_epoch FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC NULLS LAST, run_id DESC NULLS LAST,
              username ASC NULLS LAST, title ASC NULLS LAST, country ASC NULLS LAST, followers ASC NULLS LAST,
              status ASC NULLS LAST, joined_date ASC NULLS LAST, last_online_date ASC NULLS LAST,
              is_streamer ASC NULLS LAST, last_online_epoch ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY player_id) AS fetches FROM c)
SELECT player_id, username, title, country, followers, status, joined_date, last_online_date, is_streamer, fetched_at,
       CAST(fetches AS BIGINT) AS fetches, last_online_epoch
FROM r WHERE rn = 1
