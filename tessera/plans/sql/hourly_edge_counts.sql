-- Rows and distinct non-null sources per UTC hour.
SELECT make_timestamp(CAST(floor(epoch_us(seen_at) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT src) AS BIGINT) AS n_sources
FROM graph_edges GROUP BY 1
