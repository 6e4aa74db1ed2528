-- Breadth-first partition sizes: 8 hops, smallest nearest seed.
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
),
seeds AS (
  SELECT DISTINCT id FROM (SELECT id, row_number() OVER (PARTITION BY file ORDER BY line_no) AS rn FROM adj) WHERE rn <= 10
),
g AS (SELECT src, dst FROM e ),
r0 AS MATERIALIZED (SELECT id, id AS label, 0 AS depth FROM seeds),
r1 AS MATERIALIZED (
  SELECT g.dst AS id, min(f.label) AS label, 1 AS depth FROM r0 f JOIN g ON f.id = g.src
  WHERE g.dst NOT IN (SELECT id FROM r0) GROUP BY g.dst
),
r2 AS MATERIALIZED (
  SELECT g.dst AS id, min(f.label) AS label, 2 AS depth FROM r1 f JOIN g ON f.id = g.src
  WHERE g.dst NOT IN (SELECT id FROM r0 UNION ALL SELECT id FROM r1) GROUP BY g.dst
),
r3 AS MATERIALIZED (
  SELECT g.dst AS id, min(f.label) AS label, 3 AS depth FROM r2 f JOIN g ON f.id = g.src
  WHERE g.dst NOT IN (SELECT id FROM r0 UNION ALL SELECT id FROM r1 UNION ALL SELECT id FROM r2) GROUP BY g.dst
),
r4 AS MATERIALIZED (
  SELECT g.dst AS id, min(f.label) AS label, 4 AS depth FROM r3 f JOIN g ON f.id = g.src
  WHERE g.dst NOT IN (SELECT id FROM r0 UNION ALL SELECT id FROM r1 UNION ALL SELECT id FROM r2 UNION ALL SELECT id FROM r3) GROUP BY g.dst
),
r5 AS MATERIALIZED (
  SELECT g.dst AS id, min(f.label) AS label, 5 AS depth FROM r4 f JOIN g ON f.id = g.src
  WHERE g.dst NOT IN (SELECT id FROM r0 UNION ALL SELECT id FROM r1 UNION ALL SELECT id FROM r2 UNION ALL SELECT id FROM r3 UNION ALL SELECT id FROM r4) GROUP BY g.dst
),
r6 AS MATERIALIZED (
  SELECT g.dst AS id, min(f.label) AS label, 6 AS depth FROM r5 f JOIN g ON f.id = g.src
  WHERE g.dst NOT IN (SELECT id FROM r0 UNION ALL SELECT id FROM r1 UNION ALL SELECT id FROM r2 UNION ALL SELECT id FROM r3 UNION ALL SELECT id FROM r4 UNION ALL SELECT id FROM r5) GROUP BY g.dst
),
r7 AS MATERIALIZED (
  SELECT g.dst AS id, min(f.label) AS label, 7 AS depth FROM r6 f JOIN g ON f.id = g.src
  WHERE g.dst NOT IN (SELECT id FROM r0 UNION ALL SELECT id FROM r1 UNION ALL SELECT id FROM r2 UNION ALL SELECT id FROM r3 UNION ALL SELECT id FROM r4 UNION ALL SELECT id FROM r5 UNION ALL SELECT id FROM r6) GROUP BY g.dst
),
r8 AS MATERIALIZED (
  SELECT g.dst AS id, min(f.label) AS label, 8 AS depth FROM r7 f JOIN g ON f.id = g.src
  WHERE g.dst NOT IN (SELECT id FROM r0 UNION ALL SELECT id FROM r1 UNION ALL SELECT id FROM r2 UNION ALL SELECT id FROM r3 UNION ALL SELECT id FROM r4 UNION ALL SELECT id FROM r5 UNION ALL SELECT id FROM r6 UNION ALL SELECT id FROM r7) GROUP BY g.dst
),
reached AS (SELECT * FROM r0 UNION ALL SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3 UNION ALL SELECT * FROM r4 UNION ALL SELECT * FROM r5 UNION ALL SELECT * FROM r6 UNION ALL SELECT * FROM r7 UNION ALL SELECT * FROM r8),
labels AS (
  SELECT coalesce(v.id, r.id) AS id, r.label FROM (SELECT DISTINCT id FROM adj) v FULL JOIN reached r ON v.id = r.id
)
SELECT CAST(coalesce(label, -1) AS BIGINT) AS label, CAST(count(*) AS BIGINT) AS size FROM labels GROUP BY 1
