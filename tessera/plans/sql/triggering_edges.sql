-- Each edge with the latest strictly earlier edge that enters its source from another vertex.
WITH e AS (
  SELECT src, dst, seen_at FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL
), arrivals AS (
  SELECT dst AS id, seen_at, min(src) AS from_id FROM e WHERE src <> dst GROUP BY dst, seen_at
)
SELECT e.src, e.dst, e.seen_at, a.from_id, a.seen_at AS from_seen_at
FROM e ASOF LEFT JOIN arrivals a ON e.src = a.id AND e.seen_at > a.seen_at
