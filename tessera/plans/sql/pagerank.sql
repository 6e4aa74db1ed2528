-- PageRank, 20 iterations, dangling rank spread evenly.
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
n AS (SELECT count(*) AS n FROM v),
outw AS (SELECT src, count(*) AS w FROM e GROUP BY src),
links AS (SELECT e.src, e.dst, 1.0 / o.w AS share FROM e JOIN outw o ON e.src = o.src),
r0 AS MATERIALIZED (SELECT id, 1.0 / (SELECT n FROM n) AS rank FROM v),
r1 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r0 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r0 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r2 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r1 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r1 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r3 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r2 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r2 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r4 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r3 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r3 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r5 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r4 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r4 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r6 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r5 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r5 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r7 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r6 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r6 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r8 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r7 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r7 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r9 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r8 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r8 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r10 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r9 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r9 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r11 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r10 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r10 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r12 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r11 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r11 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r13 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r12 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r12 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r14 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r13 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r13 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r15 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r14 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r14 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r16 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r15 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r15 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r17 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r16 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r16 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r18 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r17 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r17 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r19 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r18 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r18 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
),
r20 AS MATERIALIZED (
  SELECT v.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(s.inflow, 0.0)
    + (SELECT coalesce(sum(rank), 0.0) FROM r19 WHERE id NOT IN (SELECT src FROM outw)) / (SELECT n FROM n)) AS rank
  FROM v LEFT JOIN (SELECT l.dst, sum(r.rank * l.share) AS inflow FROM links l JOIN r19 r ON l.src = r.id GROUP BY l.dst) s
  ON v.id = s.dst
)
SELECT id, CAST(rank AS DOUBLE) AS rank FROM r20
