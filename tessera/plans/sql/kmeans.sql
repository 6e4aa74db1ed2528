-- Five Lloyd rounds from the given centroids; empty clusters drop out.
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
c5 AS MATERIALIZED (SELECT cid, avg(x) AS x, avg(y) AS y, CAST(count(*) AS BIGINT) AS n_points FROM a5 GROUP BY cid)
SELECT cid, x, y, n_points FROM c5
