-- Three most-clicked urls per one-hour window sliding by five minutes.
WITH c AS (SELECT DISTINCT click_id, url, ts_ms FROM click_events WHERE url IS NOT NULL),
counts AS (
  SELECT CAST(floor(ts_ms / 300000.0) AS BIGINT) - i AS sp, url, count(*) AS clicks
  FROM c, range(12) AS g(i) GROUP BY ALL
)
SELECT make_timestamp(sp * 300000000) AS window_start,
       make_timestamp(sp * 300000000 + 3600000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY sp ORDER BY clicks DESC, url) AS INTEGER) AS rank,
       url, clicks
FROM counts QUALIFY rank <= 3
