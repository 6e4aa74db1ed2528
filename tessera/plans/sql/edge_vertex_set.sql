-- Distinct non-null ids over sources and targets.
SELECT DISTINCT id FROM (SELECT src AS id FROM graph_edges UNION ALL SELECT dst FROM graph_edges) WHERE id IS NOT NULL
