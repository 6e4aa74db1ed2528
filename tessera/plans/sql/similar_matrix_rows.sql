-- The ten rows of M most similar to each row by cosine; equal cosines go to the smaller index.
WITH c AS (SELECT i, j, sum(v) AS v FROM matrix_entries WHERE matrix = 'M' AND v IS NOT NULL GROUP BY i, j),
n AS (SELECT i, sqrt(sum(v * v)) AS norm FROM c GROUP BY i),
p AS (
  SELECT a.i, b.i AS other, sum(a.v * b.v) / any_value(na.norm * nb.norm) AS cosine
  FROM c a JOIN c b ON a.j = b.j AND a.i <> b.i JOIN n na ON na.i = a.i JOIN n nb ON nb.i = b.i
  WHERE na.norm > 0 AND nb.norm > 0
  GROUP BY a.i, b.i
),
r AS (
  SELECT i, CAST(row_number() OVER (PARTITION BY i ORDER BY round(cosine, 12) DESC, other) AS INTEGER) AS rank, other, cosine
  FROM p WHERE round(cosine, 12) > 0
)
SELECT i, rank, other, cosine FROM r WHERE rank <= 10
