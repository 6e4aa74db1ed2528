-- Triangles and local clustering coefficient of every vertex, direction ignored.
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
l AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
t AS (
  SELECT x.a AS id, count(*) AS n
  FROM l x JOIN l y ON x.b = y.a JOIN l z ON y.b = z.a AND z.b = x.a
  WHERE x.b < y.b GROUP BY x.a
),
d AS (SELECT a AS id, count(*) AS n FROM l GROUP BY a)
SELECT v.id, coalesce(d.n, 0) AS n_links, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN coalesce(d.n, 0) < 2 THEN 0.0 ELSE 2.0 * coalesce(t.n, 0) / (d.n * (d.n - 1)) END AS clustering
FROM v LEFT JOIN d ON v.id = d.id LEFT JOIN t ON v.id = t.id
