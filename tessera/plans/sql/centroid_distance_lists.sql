-- Each point with all centroids and their distances, sorted by distance, x, y.
SELECT p.point_id, p.x, p.y,
       list_sort(list({'distance': sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), 'x': c.x, 'y': c.y})) AS centroids
FROM points p CROSS JOIN centroids c WHERE p.x IS NOT NULL AND p.y IS NOT NULL
GROUP BY p.point_id, p.x, p.y
