-- First five valid adjacency lines of each file.
WITH l AS (
  SELECT file, line_no, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS body
  FROM text_lines WHERE starts_with(file, 'adjacency/')
), p AS (
  SELECT file, line_no, list_transform(string_split(body, ','), lambda x: TRY_CAST(x AS BIGINT)) AS ids
  FROM l WHERE regexp_full_match(body, '[+-]?[0-9]+(,[+-]?[0-9]+)*')
), v AS (
  SELECT file, line_no, ids[1] AS id,
         row_number() OVER (PARTITION BY file ORDER BY line_no) AS rn
  FROM p WHERE NOT list_contains(list_transform(ids, lambda x: x IS NULL), true)
)
SELECT file, line_no, id FROM v WHERE rn <= 5
