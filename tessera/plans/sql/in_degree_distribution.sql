-- In-degree distribution: targets per in-degree.
SELECT degree, CAST(count(*) AS BIGINT) AS n_vertices
FROM (SELECT dst, count(*) AS degree FROM graph_edges WHERE dst IS NOT NULL GROUP BY dst)
GROUP BY degree
