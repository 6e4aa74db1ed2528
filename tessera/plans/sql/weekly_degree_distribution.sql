-- Out-degree distribution per ISO week (Monday, UTC).
WITH e AS (
  SELECT src, CAST(floor(epoch_us(seen_at) / 86400000000) AS BIGINT) AS d FROM graph_edges WHERE src IS NOT NULL
), w AS (
  SELECT src, DATE '1970-01-01' + CAST(d - ((d + 3) % 7 + 7) % 7 AS INTEGER) AS week_start FROM e
)
SELECT week_start, degree, CAST(count(*) AS BIGINT) AS n_vertices
FROM (SELECT week_start, src, count(*) AS degree FROM w GROUP BY week_start, src)
GROUP BY week_start, degree
