-- The clicks of user 'Mary' (exact match) with their display strings.
SELECT click_id, "user", url, ts_ms,
       'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timestamp=' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || '}' AS text
FROM click_events
WHERE "user" = 'Mary'
