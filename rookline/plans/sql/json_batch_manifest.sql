-- Records and fewest files of at most 100 per run and roster title.
SELECT run_id, roster_title, CAST(count(*) AS BIGINT) AS documents, CAST(ceil(count(*) / 100) AS BIGINT) AS files
FROM profiles GROUP BY run_id, roster_title
