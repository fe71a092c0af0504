-- Countries added, removed or changed in the summary between the two latest runs.
WITH ra AS (SELECT min(run_id) AS a FROM (SELECT run_id FROM crawl_runs ORDER BY run_id DESC LIMIT 2)),
rb AS (SELECT max(run_id) AS b FROM crawl_runs),
ga AS (WITH profiles AS (SELECT * FROM profiles WHERE run_id <= (SELECT a FROM ra)),
            stats_snapshots AS (SELECT * FROM stats_snapshots WHERE run_id <= (SELECT a FROM ra))
       SELECT * FROM ({{country_summary}})),
gb AS (WITH profiles AS (SELECT * FROM profiles WHERE run_id <= (SELECT b FROM rb)),
            stats_snapshots AS (SELECT * FROM stats_snapshots WHERE run_id <= (SELECT b FROM rb))
       SELECT * FROM ({{country_summary}})),
j AS (SELECT coalesce(ga.country, gb.country) AS country, ga AS oa, gb AS ob FROM ga FULL OUTER JOIN gb ON ga.country = gb.country)
SELECT country,
       CASE WHEN oa IS NULL THEN 'added' WHEN ob IS NULL THEN 'removed' ELSE 'changed' END AS change,
       oa.total_players AS old_total_players, ob.total_players AS new_total_players,
       oa.avg_blitz_rating AS old_avg_blitz_rating, ob.avg_blitz_rating AS new_avg_blitz_rating,
       oa.top_player_name AS old_top_player_name, ob.top_player_name AS new_top_player_name
FROM j WHERE oa IS NULL OR ob IS NULL OR oa IS DISTINCT FROM ob
