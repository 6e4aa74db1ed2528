-- Non-null values per key; null keys form one group.
SELECT key, CAST(count(value) AS BIGINT) AS n FROM measures GROUP BY key
