-- Each valid behaviour record as its display string; times are whole seconds,
-- so the fraction of a second is always '.0'.
WITH split_lines AS (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM behavior_lines
),
typed AS (
  SELECT line_no, f, CASE WHEN len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
                     THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split_lines
)
SELECT line_no,
       'UserBehavior{userID=''' || f[1] || ''', itemId=''' || f[2] || ''', categoryId=''' || f[3]
       || ''', behavior=''' || f[4] || ''', timeStamp='
       || strftime(make_timestamp(secs * 1000000), '%Y-%m-%d %H:%M:%S') || '.0}' AS text
FROM typed
WHERE len(f) >= 5 AND secs BETWEEN -9223372036854 AND 9223372036854
