-- Lower-cased usernames with two or more exact spellings across the tables.
WITH m AS ({{roster_members}}),
a AS (SELECT username FROM m UNION ALL SELECT username FROM profiles UNION ALL SELECT username FROM stats_snapshots)
SELECT lower(username) AS name_key, list_sort(list(DISTINCT username)) AS spellings, CAST(count(*) AS BIGINT) AS occurrences
FROM a WHERE username IS NOT NULL GROUP BY lower(username) HAVING count(DISTINCT username) >= 2
