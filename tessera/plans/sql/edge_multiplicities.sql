-- Each distinct edge with its count and first and last sighting.
SELECT src, dst, CAST(count(*) AS BIGINT) AS n, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
