-- One summed value per (matrix, i, j).
SELECT matrix, i, j, sum(v) AS v FROM matrix_entries WHERE v IS NOT NULL GROUP BY matrix, i, j
