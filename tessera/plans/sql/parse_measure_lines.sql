-- Strictly read measure lines key,value; no space anywhere in the line.
WITH l AS (
  SELECT file, line_no, regexp_replace(line, '\r$', '') AS s FROM text_lines WHERE starts_with(file, 'measures/')
), p AS (
  SELECT file, line_no, s, string_split(s, ',') AS f FROM l
), t AS (
  SELECT file, line_no, s,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS key,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[2] AS DOUBLE) END AS value
  FROM p
)
SELECT file, line_no, key, value FROM t
WHERE key IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND NOT contains(s, ' ')
