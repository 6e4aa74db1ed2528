-- Largest vertex id reaching each vertex within three hops, own id included.
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
v0 AS MATERIALIZED (SELECT id, id AS value FROM (SELECT src AS id FROM e UNION SELECT dst FROM e)),
v1 AS MATERIALIZED (
  SELECT v.id, greatest(v.value, coalesce(m.msg, v.value)) AS value
  FROM v0 v LEFT JOIN (SELECT e.dst, max(s.value) AS msg FROM e JOIN v0 s ON e.src = s.id GROUP BY e.dst) m ON v.id = m.dst
),
v2 AS MATERIALIZED (
  SELECT v.id, greatest(v.value, coalesce(m.msg, v.value)) AS value
  FROM v1 v LEFT JOIN (SELECT e.dst, max(s.value) AS msg FROM e JOIN v1 s ON e.src = s.id GROUP BY e.dst) m ON v.id = m.dst
),
v3 AS MATERIALIZED (
  SELECT v.id, greatest(v.value, coalesce(m.msg, v.value)) AS value
  FROM v2 v LEFT JOIN (SELECT e.dst, max(s.value) AS msg FROM e JOIN v2 s ON e.src = s.id GROUP BY e.dst) m ON v.id = m.dst
)
SELECT id, value FROM v3
