-- Share of each catalog title among a country's titled silver players.
WITH silver AS ({{players_silver}}),
c AS (SELECT country, title, count(*) AS players FROM silver
      WHERE country IS NOT NULL AND title IN ('GM','IM','FM','CM','NM','WGM','WIM','WFM','WCM','WNM')
      GROUP BY country, title)
SELECT country, title, CAST(players AS BIGINT) AS players,
       players / sum(players) OVER (PARTITION BY country) AS share FROM c
