-- Summary statistics per non-null key.
SELECT key, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(value) AS BIGINT) AS n_values,
       sum(value) AS total, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean
FROM measures WHERE key IS NOT NULL GROUP BY key
