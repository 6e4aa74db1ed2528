-- Points of each nearest-centroid cluster, ids ascending.
WITH d AS (
  SELECT p.point_id, c.cid, sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS distance
  FROM points p CROSS JOIN centroids c WHERE p.x IS NOT NULL AND p.y IS NOT NULL
), a AS (
  SELECT point_id, arg_min(cid, (distance, cid)) AS cid FROM d GROUP BY point_id
)
SELECT cid, CAST(count(*) AS BIGINT) AS n_points, list_sort(list(point_id)) AS point_ids FROM a GROUP BY cid
