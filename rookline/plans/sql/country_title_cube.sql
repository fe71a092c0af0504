-- Player counts by country and title with subtotals and a grand total.
WITH silver AS ({{players_silver}}), c AS (SELECT * FROM silver WHERE country IS NOT NULL)
SELECT 'country_title' AS level, country, title, CAST(count(*) AS BIGINT) AS players FROM c GROUP BY country, title
UNION ALL SELECT 'country', country, NULL, CAST(count(*) AS BIGINT) FROM c GROUP BY country
UNION ALL SELECT 'title', NULL, title, CAST(count(*) AS BIGINT) FROM c GROUP BY title
UNION ALL SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT) FROM c
