-- One row per sample id with its time as a timestamp.
SELECT DISTINCT sample_id, channel, value, ts_ms, make_timestamp(ts_ms * 1000) AS ts FROM int_samples
