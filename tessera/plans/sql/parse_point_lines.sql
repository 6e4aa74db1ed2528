-- Strictly read point lines x,y.
WITH l AS (
  SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM text_lines WHERE starts_with(file, 'points/')
), p AS (
  SELECT file, line_no,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[1] AS DOUBLE) END AS x,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[2] AS DOUBLE) END AS y
  FROM l
)
SELECT file, line_no, x, y FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
