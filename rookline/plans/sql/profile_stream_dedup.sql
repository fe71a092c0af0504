-- Each distinct profile row once.
SELECT DISTINCT player_id, username, name, title, country, location, followers, status, joined, last_online,
       is_streamer, verified, league, roster_title, run_id, fetched_at
FROM profiles
