-- Running sum and count per channel in sample_id order.
WITH s AS (SELECT DISTINCT sample_id, channel, value FROM int_samples WHERE value IS NOT NULL)
SELECT sample_id, channel, CAST(sum(value) OVER w AS BIGINT) AS total, count(*) OVER w AS n
FROM s WINDOW w AS (PARTITION BY channel ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
