-- UTC dates of the profile epoch fields.
SELECT player_id, username, run_id,
       DATE '1970-01-01' + CAST(floor(joined / 86400) AS INTEGER) AS joined_date,
       DATE '1970-01-01' + CAST(floor(last_online / 86400) AS INTEGER) AS last_online_date
FROM profiles
