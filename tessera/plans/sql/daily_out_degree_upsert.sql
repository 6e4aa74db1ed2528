-- Per source: all its rows and their first and last sighting.
SELECT src, CAST(count(*) AS BIGINT) AS degree, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM graph_edges WHERE src IS NOT NULL GROUP BY src
