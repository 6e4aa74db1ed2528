-- Out-degree distribution: sources per out-degree, null sources ignored.
SELECT degree, CAST(count(*) AS BIGINT) AS n_vertices
FROM (SELECT src, count(*) AS degree FROM graph_edges WHERE src IS NOT NULL GROUP BY src)
GROUP BY degree
