-- One row per listed username of each roster document.
SELECT doc_id, CAST(u.pos AS INTEGER) AS position, run_id, roster_title, u.username
FROM roster_docs, LATERAL (SELECT unnest(players) AS username, generate_subscripts(players, 1) AS pos) u
