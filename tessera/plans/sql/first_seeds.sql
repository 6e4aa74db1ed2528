-- First ten valid adjacency lines by file, then line number.
WITH l AS (
  SELECT file, line_no, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS body
  FROM text_lines WHERE starts_with(file, 'adjacency/')
), p AS (
  SELECT file, line_no, list_transform(string_split(body, ','), lambda x: TRY_CAST(x AS BIGINT)) AS ids
  FROM l WHERE regexp_full_match(body, '[+-]?[0-9]+(,[+-]?[0-9]+)*')
)
SELECT file, line_no, ids[1] AS id FROM p
WHERE NOT list_contains(list_transform(ids, lambda x: x IS NULL), true)
ORDER BY file, line_no LIMIT 10
