-- Users of each item who viewed it, then put it in the cart, then bought it.
WITH split_lines AS (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM behavior_lines
),
typed AS (
  SELECT line_no, f, CASE WHEN len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
                     THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split_lines
),
records AS (
  SELECT line_no, f[1] AS user_id, f[2] AS item_id, f[4] AS behavior, secs
  FROM typed WHERE len(f) >= 5 AND secs BETWEEN -9223372036854 AND 9223372036854
),
viewed AS (SELECT item_id, user_id, min(secs) AS at FROM records WHERE behavior = 'pv' GROUP BY ALL),
carted AS (
  SELECT v.item_id, v.user_id, min(r.secs) AS at
  FROM viewed v JOIN records r ON r.item_id = v.item_id AND r.user_id = v.user_id AND r.behavior = 'cart' AND r.secs >= v.at
  GROUP BY ALL
),
bought AS (
  SELECT DISTINCT c.item_id, c.user_id
  FROM carted c JOIN records r ON r.item_id = c.item_id AND r.user_id = c.user_id AND r.behavior = 'buy' AND r.secs >= c.at
)
SELECT item_id, count(*) AS viewers, count(c.user_id) AS carted, count(b.user_id) AS bought
FROM viewed v LEFT JOIN carted c USING (item_id, user_id) LEFT JOIN bought b USING (item_id, user_id)
GROUP BY item_id
