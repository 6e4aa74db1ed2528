-- Edge rows per non-null target.
SELECT dst, CAST(count(*) AS BIGINT) AS degree FROM graph_edges WHERE dst IS NOT NULL GROUP BY dst
