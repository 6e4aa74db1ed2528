-- Out-degree distribution of leniently read edge lines, plus (0, 0) when a source is unreadable.
WITH lines AS (
  SELECT trim(split_part(regexp_replace(line, '\r$', ''), ',', 1), ' ') AS a
  FROM text_lines WHERE starts_with(file, 'edges/')
), parsed AS (
  SELECT CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS src FROM lines
)
SELECT degree, CAST(count(*) AS BIGINT) AS n_vertices
FROM (SELECT src, count(*) AS degree FROM parsed WHERE src IS NOT NULL GROUP BY src)
GROUP BY degree
UNION ALL
SELECT CAST(0 AS BIGINT), CAST(0 AS BIGINT) WHERE EXISTS (SELECT 1 FROM parsed WHERE src IS NULL)
