-- Sparse product M x N from the strictly read raw matrix lines.
WITH l AS (
  SELECT file, line_no, split_part(substr(file, 8), '-', 1) AS matrix,
         string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM text_lines WHERE starts_with(file, 'matrix/')
), p AS (
  SELECT file, line_no, matrix,
    CASE WHEN len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS i,
    CASE WHEN len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS j,
    CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[3] AS DOUBLE) END AS v
  FROM l
),
entries AS (
  SELECT matrix, i, j, v FROM p
  WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL AND isfinite(v)
)
SELECT m.i, n.j, sum(m.v * n.v) AS v
FROM entries m JOIN entries n ON m.j = n.i
WHERE m.matrix = 'M' AND n.matrix = 'N'
GROUP BY m.i, n.j
