-- Global running count, sum, average, minimum and maximum in sample_id order.
WITH s AS (SELECT DISTINCT sample_id, value FROM int_samples WHERE value IS NOT NULL)
SELECT sample_id, count(*) OVER w AS n, CAST(sum(value) OVER w AS BIGINT) AS total,
       CAST(sum(value) OVER w AS DOUBLE) / count(*) OVER w AS avg,
       min(value) OVER w AS min_value, max(value) OVER w AS max_value
FROM s WINDOW w AS (ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
