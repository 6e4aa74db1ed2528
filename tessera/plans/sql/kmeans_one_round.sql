-- One k-means step: assign to the nearest centroid, then average per centroid.
WITH pts AS (SELECT point_id, x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL),
d AS (
  SELECT p.point_id, p.x, p.y, c.cid, sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS distance
  FROM pts p CROSS JOIN centroids c
), a AS (
  SELECT point_id, any_value(x) AS x, any_value(y) AS y, arg_min(cid, (distance, cid)) AS cid FROM d GROUP BY point_id
)
SELECT cid, avg(x) AS x, avg(y) AS y, CAST(count(*) AS BIGINT) AS n_points FROM a GROUP BY cid
