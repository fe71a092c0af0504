-- One row per player_id from the exact-username join of profiles and stats,
-- picked by newest snapshot, newest last_online, newest fetch, then the
-- smallest output values (nulls last).
WITH s AS (
    SELECT username,
           coalesce(snapshot_ts,
                    try_cast(nullif(regexp_extract(source_file, '_([0-9]+)\.json$', 1), '') AS BIGINT)) AS snapshot_time,
           chess_blitz.best.rating AS blitz_BestRating,
           chess_blitz.last.rating AS blitz_lastRating,
           chess_blitz.record.win AS blitz_Wins,
           chess_blitz.record.loss AS blitz_Losses,
           chess_blitz.record.draw AS blitz_Draws,
           chess_rapid.best.rating AS rapid_BestRating,
           chess_rapid.last.rating AS rapid_LastRating,
           chess_rapid.record.win AS rapid_Wins,
           chess_rapid.record.loss AS rapid_Losses,
           chess_rapid.record.draw AS rapid_Draws
    FROM stats_snapshots
),
p AS (
    SELECT username, player_id,
           CASE WHEN country IS NULL THEN NULL ELSE string_split(country, '/')[-1] END AS country,
           followers, title, status,
           DATE '1970-01-01' + CAST(floor(joined / 86400) AS INTEGER) AS joined,
           DATE '1970-01-01' + CAST(floor(last_online / 86400) AS INTEGER) AS last_online,
           is_streamer,
           last_online AS last_online_epoch,
           epoch_us(fetched_at) AS fetched_us
    FROM profiles
),
j AS (
    SELECT p.*, s.* EXCLUDE (username) FROM p JOIN s ON p.username = s.username
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id
        ORDER BY snapshot_time DESC NULLS LAST, last_online_epoch DESC NULLS LAST, fetched_us DESC NULLS LAST,
                 username ASC NULLS LAST, player_id ASC NULLS LAST, country ASC NULLS LAST, followers ASC NULLS LAST,
                 title ASC NULLS LAST, status ASC NULLS LAST, joined ASC NULLS LAST, last_online ASC NULLS LAST,
                 is_streamer ASC NULLS LAST, blitz_BestRating ASC NULLS LAST, blitz_lastRating ASC NULLS LAST,
                 blitz_Wins ASC NULLS LAST, blitz_Losses ASC NULLS LAST, blitz_Draws ASC NULLS LAST,
                 rapid_BestRating ASC NULLS LAST, rapid_LastRating ASC NULLS LAST, rapid_Wins ASC NULLS LAST,
                 rapid_Losses ASC NULLS LAST, rapid_Draws ASC NULLS LAST) AS rn
    FROM j
)
SELECT username, player_id, country, followers, title, status, joined, last_online, is_streamer,
       blitz_BestRating, blitz_lastRating, blitz_Wins, blitz_Losses, blitz_Draws,
       rapid_BestRating, rapid_LastRating, rapid_Wins, rapid_Losses, rapid_Draws
FROM ranked WHERE rn = 1
