-- Latest fetched profile per non-null player_id, cleaned, with distinct fetch count.
SELECT * EXCLUDE (last_online_epoch) FROM ({{player_directory_full}})
