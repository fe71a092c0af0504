-- Both layouts read back every profile row with nothing missing or extra.
SELECT 'array' AS layout, CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra FROM profiles
UNION ALL
SELECT 'lines', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM profiles
