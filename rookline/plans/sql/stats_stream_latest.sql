-- Newest snapshot per username (the streaming job's final state).
SELECT * EXCLUDE (snapshots) FROM ({{latest_snapshot_per_player}})
