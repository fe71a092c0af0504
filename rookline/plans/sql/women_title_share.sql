-- Titled players and the share holding a women-only title, per country.
WITH silver AS ({{players_silver}})
SELECT country, CAST(count(*) AS BIGINT) AS titled, CAST(count(*) FILTER (t.women_only) AS BIGINT) AS women,
       count(*) FILTER (t.women_only) / count(*) AS share
FROM silver s JOIN titles t ON s.title = t.title_code WHERE s.country IS NOT NULL GROUP BY country
