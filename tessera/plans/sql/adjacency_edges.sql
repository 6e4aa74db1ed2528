-- One edge per listed neighbour of each valid adjacency line.
WITH l AS (
  SELECT file, line_no, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS body
  FROM text_lines WHERE starts_with(file, 'adjacency/')
), p AS (
  SELECT file, line_no, list_transform(string_split(body, ','), lambda x: TRY_CAST(x AS BIGINT)) AS ids
  FROM l WHERE regexp_full_match(body, '[+-]?[0-9]+(,[+-]?[0-9]+)*')
), adj AS (
  SELECT file, line_no, ids[1] AS id, ids[2:] AS adjacent
  FROM p WHERE NOT list_contains(list_transform(ids, lambda x: x IS NULL), true)
), e AS (
  SELECT id AS src, unnest(adjacent) AS dst FROM adj
)
SELECT src, dst FROM e
