-- Running count, average, minimum and maximum per channel in sample_id order.
WITH s AS (SELECT DISTINCT sample_id, channel, value FROM int_samples WHERE value IS NOT NULL)
SELECT sample_id, channel, count(*) OVER w AS n,
       CAST(sum(value) OVER w AS DOUBLE) / count(*) OVER w AS avg,
       min(value) OVER w AS min_value, max(value) OVER w AS max_value
FROM s WINDOW w AS (PARTITION BY channel ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
