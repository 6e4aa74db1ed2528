-- Centroids in play and squared-distance cost of each of the five rounds.
WITH pts AS (SELECT point_id, x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL),
c0 AS (SELECT cid, x, y, CAST(NULL AS BIGINT) AS n_points FROM centroids),
a1 AS MATERIALIZED (
  SELECT p.point_id, any_value(p.x) AS x, any_value(p.y) AS y,
         arg_min(c.cid, (sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), c.cid)) AS cid
  FROM pts p CROSS JOIN c0 c GROUP BY p.point_id
),
c1 AS MATERIALIZED (SELECT cid, avg(x) AS x, avg(y) AS y, CAST(count(*) AS BIGINT) AS n_points FROM a1 GROUP BY cid),
a2 AS MATERIALIZED (
  SELECT p.point_id, any_value(p.x) AS x, any_value(p.y) AS y,
         arg_min(c.cid, (sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), c.cid)) AS cid
  FROM pts p CROSS JOIN c1 c GROUP BY p.point_id
),
c2 AS MATERIALIZED (SELECT cid, avg(x) AS x, avg(y) AS y, CAST(count(*) AS BIGINT) AS n_points FROM a2 GROUP BY cid),
a3 AS MATERIALIZED (
  SELECT p.point_id, any_value(p.x) AS x, any_value(p.y) AS y,
         arg_min(c.cid, (sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), c.cid)) AS cid
  FROM pts p CROSS JOIN c2 c GROUP BY p.point_id
),
c3 AS MATERIALIZED (SELECT cid, avg(x) AS x, avg(y) AS y, CAST(count(*) AS BIGINT) AS n_points FROM a3 GROUP BY cid),
a4 AS MATERIALIZED (
  SELECT p.point_id, any_value(p.x) AS x, any_value(p.y) AS y,
         arg_min(c.cid, (sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), c.cid)) AS cid
  FROM pts p CROSS JOIN c3 c GROUP BY p.point_id
),
c4 AS MATERIALIZED (SELECT cid, avg(x) AS x, avg(y) AS y, CAST(count(*) AS BIGINT) AS n_points FROM a4 GROUP BY cid),
a5 AS MATERIALIZED (
  SELECT p.point_id, any_value(p.x) AS x, any_value(p.y) AS y,
         arg_min(c.cid, (sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), c.cid)) AS cid
  FROM pts p CROSS JOIN c4 c GROUP BY p.point_id
),
c5 AS MATERIALIZED (SELECT cid, avg(x) AS x, avg(y) AS y, CAST(count(*) AS BIGINT) AS n_points FROM a5 GROUP BY cid),
k1 AS (SELECT 1 AS round, (SELECT CAST(count(*) AS BIGINT) FROM c0) AS n_centroids,
  sum((a.x - c.x) * (a.x - c.x) + (a.y - c.y) * (a.y - c.y)) AS cost FROM a1 a JOIN c0 c ON a.cid = c.cid),
k2 AS (SELECT 2 AS round, (SELECT CAST(count(*) AS BIGINT) FROM c1) AS n_centroids,
  sum((a.x - c.x) * (a.x - c.x) + (a.y - c.y) * (a.y - c.y)) AS cost FROM a2 a JOIN c1 c ON a.cid = c.cid),
k3 AS (SELECT 3 AS round, (SELECT CAST(count(*) AS BIGINT) FROM c2) AS n_centroids,
  sum((a.x - c.x) * (a.x - c.x) + (a.y - c.y) * (a.y - c.y)) AS cost FROM a3 a JOIN c2 c ON a.cid = c.cid),
k4 AS (SELECT 4 AS round, (SELECT CAST(count(*) AS BIGINT) FROM c3) AS n_centroids,
  sum((a.x - c.x) * (a.x - c.x) + (a.y - c.y) * (a.y - c.y)) AS cost FROM a4 a JOIN c3 c ON a.cid = c.cid),
k5 AS (SELECT 5 AS round, (SELECT CAST(count(*) AS BIGINT) FROM c4) AS n_centroids,
  sum((a.x - c.x) * (a.x - c.x) + (a.y - c.y) * (a.y - c.y)) AS cost FROM a5 a JOIN c4 c ON a.cid = c.cid)
SELECT * FROM k1 UNION ALL SELECT * FROM k2 UNION ALL SELECT * FROM k3 UNION ALL SELECT * FROM k4 UNION ALL SELECT * FROM k5
