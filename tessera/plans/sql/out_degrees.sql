-- Edge rows per non-null source.
SELECT src, CAST(count(*) AS BIGINT) AS degree FROM graph_edges WHERE src IS NOT NULL GROUP BY src
