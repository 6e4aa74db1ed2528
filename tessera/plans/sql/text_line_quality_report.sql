-- Lines accepted and rejected by the strict reader of each file family.
WITH t AS (
  SELECT split_part(file, '/', 1) AS family, file, regexp_replace(line, '\r$', '') AS s FROM text_lines
), f AS (
  SELECT family, file, s, string_split(s, ',') AS p,
         regexp_replace(s, ',+$', '') AS body FROM t
  WHERE family IN ('adjacency', 'edges', 'matrix', 'points', 'measures')
), v AS (
  SELECT family, file, CASE family
    WHEN 'adjacency' THEN regexp_full_match(body, '[+-]?[0-9]+(,[+-]?[0-9]+)*')
         AND NOT list_contains(list_transform(string_split(body, ','), lambda x: TRY_CAST(x AS BIGINT) IS NULL), true)
    WHEN 'edges' THEN len(p) >= 2
         AND coalesce(regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL, false)
         AND coalesce(regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL, false)
    WHEN 'matrix' THEN len(p) >= 3
         AND coalesce(regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL, false)
         AND coalesce(regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL, false)
         AND coalesce(regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(p[3] AS DOUBLE)), false)
    WHEN 'points' THEN len(p) >= 2
         AND coalesce(regexp_full_match(p[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(p[1] AS DOUBLE)), false)
         AND coalesce(regexp_full_match(p[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(p[2] AS DOUBLE)), false)
    ELSE len(p) >= 2 AND NOT contains(s, ' ')
         AND coalesce(regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL, false)
         AND coalesce(regexp_full_match(p[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(p[2] AS DOUBLE)), false)
  END AS ok FROM f
)
SELECT family, CAST(count(DISTINCT file) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS n_valid,
       CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS n_rejected
FROM v GROUP BY family
