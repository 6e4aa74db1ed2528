-- Mean of non-null values per non-null key.
SELECT key, avg(value) AS mean FROM measures WHERE key IS NOT NULL GROUP BY key
