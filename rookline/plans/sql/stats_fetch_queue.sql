-- One stats request per run and usable username.
SELECT run_id, username, min(roster_title) AS roster_title,
       'https://api.example.test/pub/player/' || username || '/stats' AS url
FROM profiles WHERE username IS NOT NULL AND username <> '' GROUP BY run_id, username
