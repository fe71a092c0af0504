-- Distinct stats rows breaking each consistency rule, per rule and mode.
WITH d AS (SELECT DISTINCT * FROM stats_snapshots),
m AS (SELECT 'blitz' AS mode, chess_blitz AS s FROM d UNION ALL SELECT 'rapid', chess_rapid FROM d
      UNION ALL SELECT 'bullet', chess_bullet FROM d),
c AS (
  SELECT 'best_below_last' AS rule, mode, count(*) FILTER (s.best.rating < s.last.rating) AS n FROM m GROUP BY mode
  UNION ALL SELECT 'negative_record', mode, count(*) FILTER (s.record.win < 0 OR s.record.loss < 0 OR s.record.draw < 0) FROM m GROUP BY mode
  UNION ALL SELECT 'rating_out_of_range', mode, count(*) FILTER (s.last.rating < 100 OR s.last.rating > 3500) FROM m GROUP BY mode
  UNION ALL SELECT 'missing_snapshot_ts', 'all', count(*) FILTER (snapshot_ts IS NULL) FROM d
  UNION ALL SELECT 'unreadable_source_file', 'all', count(*) FILTER (NOT regexp_matches(source_file, '_[0-9]+\.json$')) FROM d)
SELECT rule, mode, CAST(n AS BIGINT) AS violations FROM c
