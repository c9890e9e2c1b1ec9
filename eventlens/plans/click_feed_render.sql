-- Every delivered click as its display string; nulls written as null.
SELECT click_id,
       'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timestamp=' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || '}' AS text
FROM click_events
