-- Distinct targets of each source, ascending.
SELECT src, list_sort(list(DISTINCT dst)) AS adjacent
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src
