-- Closest centroid per point, ties to the lowest cid.
WITH d AS (
  SELECT p.point_id, c.cid, sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS distance
  FROM points p CROSS JOIN centroids c WHERE p.x IS NOT NULL AND p.y IS NOT NULL
)
SELECT point_id, arg_min(cid, (distance, cid)) AS cid, min(distance) AS distance FROM d GROUP BY point_id
