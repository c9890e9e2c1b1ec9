-- Lines that do not parse as behaviour records, with the failed check.
WITH split_lines AS (
  SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM behavior_lines
),
typed AS (
  SELECT line_no, line, f, CASE WHEN len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
                           THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split_lines
),
records AS (
  SELECT line_no, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
         secs, make_timestamp(secs * 1000000) AS ts
  FROM typed WHERE len(f) >= 5 AND secs BETWEEN -9223372036854 AND 9223372036854
)
SELECT line_no, line, CASE WHEN len(f) < 5 THEN 'fields' ELSE 'time' END AS reason
FROM typed
WHERE NOT (len(f) >= 5 AND coalesce(secs BETWEEN -9223372036854 AND 9223372036854, false))
