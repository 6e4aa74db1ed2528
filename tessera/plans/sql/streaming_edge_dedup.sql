-- Earliest sighting of each distinct edge.
SELECT src, dst, min(seen_at) AS first_seen FROM graph_edges
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
