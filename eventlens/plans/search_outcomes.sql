-- Search phrases, how often each was searched, and how often a product page was the very next click of the visit.
WITH c AS (
  SELECT DISTINCT click_id, "user", ts_ms, regexp_replace(lower(url), '/$', '') AS page
  FROM click_events WHERE "user" IS NOT NULL
),
parts AS (
  SELECT *, string_split(page, '?')[1] AS path,
         list_filter(string_split(CASE WHEN contains(page, '?') THEN substr(page, instr(page, '?') + 1) END, '&'),
                     lambda part: starts_with(part, 'q='))[1] AS term
  FROM c
),
followed AS (
  SELECT *, lead(path) OVER w = '/product' AND CAST(lead(ts_ms) OVER w AS HUGEINT) - ts_ms < 1800000 AS is_opened
  FROM parts WINDOW w AS (PARTITION BY "user" ORDER BY ts_ms, click_id)
)
SELECT replace(substr(term, 3), '+', ' ') AS phrase, count(*) AS searches, count(*) FILTER (is_opened) AS opened
FROM followed WHERE path = '/search' AND term IS NOT NULL
GROUP BY ALL
