-- Silver players per (country, title), nulls as their own groups.
WITH silver AS ({{players_silver}})
SELECT country, title, CAST(count(*) AS BIGINT) AS players FROM silver GROUP BY country, title
