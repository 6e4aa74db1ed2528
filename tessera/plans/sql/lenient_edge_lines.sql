-- Every edge line; fields that do not read as bigint after trimming spaces are null.
WITH l AS (
  SELECT file, line_no, regexp_replace(line, '\r$', '') AS s FROM text_lines WHERE starts_with(file, 'edges/')
), f AS (
  SELECT file, line_no, trim(split_part(s, ',', 1), ' ') AS a, trim(split_part(s, ',', 2), ' ') AS b FROM l
)
SELECT file, line_no,
  CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS src,
  CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS dst
FROM f
