-- Sum and count of all distinct samples with a value.
WITH s AS (SELECT DISTINCT sample_id, value FROM int_samples WHERE value IS NOT NULL)
SELECT CAST(sum(value) AS BIGINT) AS total, count(*) AS n FROM s
