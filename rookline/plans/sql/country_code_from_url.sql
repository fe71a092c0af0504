-- Country code of each raw profile country value, with reference membership.
SELECT country, CASE WHEN country IS NULL THEN NULL ELSE string_split(country, '/')[-1] END AS country_code,
       CAST(count(*) AS BIGINT) AS profiles,
       coalesce((CASE WHEN country IS NULL THEN NULL ELSE string_split(country, '/')[-1] END) IN (SELECT country_code FROM countries), false) AS in_reference
FROM profiles GROUP BY country
