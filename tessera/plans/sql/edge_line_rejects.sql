-- Edge lines the strict reader rejects.
WITH l AS (
  SELECT file, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM text_lines WHERE starts_with(file, 'edges/')
)
SELECT file, line_no, line FROM l
WHERE NOT (len(f) >= 2
  AND coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false)
  AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false))
