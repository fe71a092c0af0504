-- Listed, fetched and missing roster members per run and title.
WITH m AS ({{roster_members}}),
g AS (SELECT DISTINCT run_id, roster_title FROM roster_docs),
s AS (SELECT DISTINCT run_id, roster_title, username FROM m WHERE username IS NOT NULL),
f AS (SELECT DISTINCT run_id, username FROM profiles WHERE username IS NOT NULL),
c AS (SELECT s.run_id, s.roster_title, count(*) AS listed, count(f.username) AS fetched
      FROM s LEFT JOIN f ON s.run_id = f.run_id AND s.username = f.username GROUP BY 1, 2)
SELECT g.run_id, g.roster_title, CAST(coalesce(listed, 0) AS BIGINT) AS listed, CAST(coalesce(fetched, 0) AS BIGINT) AS fetched,
       CAST(coalesce(listed, 0) - coalesce(fetched, 0) AS BIGINT) AS missing
FROM g LEFT JOIN c USING (run_id, roster_title)
