-- Out-degree distribution over the edge lines that the strict reader accepts.
WITH l AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM text_lines WHERE starts_with(file, 'edges/')
), p AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
  FROM l WHERE len(f) >= 2
)
SELECT degree, count(*) AS n_vertices
FROM (SELECT src, count(*) AS degree FROM p WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src)
GROUP BY degree
