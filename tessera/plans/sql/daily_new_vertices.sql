-- Vertices whose earliest sighting falls on each UTC day.
WITH v AS (SELECT src AS id, seen_at FROM graph_edges UNION ALL SELECT dst, seen_at FROM graph_edges),
f AS (SELECT id, min(seen_at) AS first_seen FROM v WHERE id IS NOT NULL GROUP BY id)
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(first_seen) / 86400000000) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS n_new
FROM f GROUP BY 1
