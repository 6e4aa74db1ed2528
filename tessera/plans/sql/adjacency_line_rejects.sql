-- Adjacency lines that are not valid.
WITH l AS (
  SELECT file, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS body
  FROM text_lines WHERE starts_with(file, 'adjacency/')
), p AS (
  SELECT *, regexp_full_match(body, '[+-]?[0-9]+(,[+-]?[0-9]+)*')
         AND NOT list_contains(list_transform(string_split(body, ','), lambda x: TRY_CAST(x AS BIGINT) IS NULL), true) AS ok
  FROM l
)
SELECT file, line_no, line FROM p WHERE NOT ok
