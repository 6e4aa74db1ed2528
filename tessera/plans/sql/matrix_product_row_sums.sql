-- Cells and total per row of M x N.
WITH cells AS (
  SELECT m.i, n.j, sum(m.v * n.v) AS v
  FROM matrix_entries m JOIN matrix_entries n ON m.j = n.i
  WHERE m.matrix = 'M' AND n.matrix = 'N' AND m.v IS NOT NULL AND n.v IS NOT NULL
  GROUP BY m.i, n.j
)
SELECT i, CAST(count(*) AS BIGINT) AS n_cells, sum(v) AS total FROM cells GROUP BY i
