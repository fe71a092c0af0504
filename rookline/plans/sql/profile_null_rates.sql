-- Nulls and empty strings per run and profile column.
WITH u AS (
  UNPIVOT (SELECT run_id,
      (player_id IS NULL)::INT AS n_player_id, 0 AS e_player_id,
      (username IS NULL)::INT AS n_username, (username = '')::INT AS e_username,
      (name IS NULL)::INT AS n_name, (name = '')::INT AS e_name,
      (title IS NULL)::INT AS n_title, (title = '')::INT AS e_title,
      (country IS NULL)::INT AS n_country, (country = '')::INT AS e_country,
      (location IS NULL)::INT AS n_location, (location = '')::INT AS e_location,
      (followers IS NULL)::INT AS n_followers, 0 AS e_followers,
      (status IS NULL)::INT AS n_status, (status = '')::INT AS e_status,
      (joined IS NULL)::INT AS n_joined, 0 AS e_joined,
      (last_online IS NULL)::INT AS n_last_online, 0 AS e_last_online,
      (is_streamer IS NULL)::INT AS n_is_streamer, 0 AS e_is_streamer,
      (verified IS NULL)::INT AS n_verified, 0 AS e_verified,
      (league IS NULL)::INT AS n_league, (league = '')::INT AS e_league,
      (roster_title IS NULL)::INT AS n_roster_title, (roster_title = '')::INT AS e_roster_title,
      (fetched_at IS NULL)::INT AS n_fetched_at, 0 AS e_fetched_at
    FROM profiles)
  ON COLUMNS(* EXCLUDE (run_id)) INTO NAME k VALUE v)
SELECT run_id, substr(k, 3) AS column_name, CAST(count(*) FILTER (WHERE k LIKE 'n_%') AS BIGINT) AS rows,
       CAST(coalesce(sum(v) FILTER (WHERE k LIKE 'n_%'), 0) AS BIGINT) AS nulls,
       CAST(coalesce(sum(coalesce(v, 0)) FILTER (WHERE k LIKE 'e_%'), 0) AS BIGINT) AS empty_strings,
       coalesce(sum(v) FILTER (WHERE k LIKE 'n_%'), 0) / count(*) FILTER (WHERE k LIKE 'n_%') AS null_fraction
FROM u GROUP BY run_id, substr(k, 3)
