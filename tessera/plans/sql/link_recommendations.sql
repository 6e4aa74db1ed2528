-- Up to ten vertices per vertex that its neighbours list most often, but it does not.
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
  SELECT DISTINCT src, dst FROM (SELECT id AS src, unnest(adjacent) AS dst FROM adj) WHERE src <> dst
), found AS (
  SELECT a.src, b.dst, count(*) AS n FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY a.src, b.dst
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY n DESC, dst) AS rank FROM found ANTI JOIN e USING (src, dst)
)
SELECT src AS id, CAST(rank AS INTEGER) AS rank, dst AS other, CAST(n AS BIGINT) AS n_common FROM ranked WHERE rank <= 10
