-- Global running sum and count of distinct samples in sample_id order.
WITH s AS (SELECT DISTINCT sample_id, value FROM int_samples WHERE value IS NOT NULL)
SELECT sample_id,
       CAST(sum(value) OVER (ORDER BY sample_id) AS BIGINT) AS total,
       count(*) OVER (ORDER BY sample_id) AS n
FROM s
