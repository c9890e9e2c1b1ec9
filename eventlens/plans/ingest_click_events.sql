-- One row per click id (redeliveries are full copies) with its time as a timestamp.
SELECT DISTINCT click_id, "user", url, ts_ms, make_timestamp(ts_ms * 1000) AS ts FROM click_events
