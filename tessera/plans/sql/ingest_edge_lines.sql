-- Strictly read edge lines: at least two fields, the first two in-range integers.
WITH l AS (
  SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM text_lines WHERE starts_with(file, 'edges/')
), p AS (
  SELECT file, line_no,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
  FROM l
)
SELECT file, line_no, src, dst FROM p WHERE src IS NOT NULL AND dst IS NOT NULL
