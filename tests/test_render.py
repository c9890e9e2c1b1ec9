"""Display strings: Java-style doubles, UTC times and nulls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions.render import event_text, java_double_text, sensor_text, utc_text


def test_double_text(spark):
    df = spark.createDataFrame(
        [(18.4,), (85.0,), (-127.0,), (float("nan"),), (None,), (0.1 + 0.2,)], "v double"
    )
    got = [r[0] for r in df.select(java_double_text(F.col("v"))).collect()]
    assert got == ["18.4", "85.0", "-127.0", "NaN", "null", "0.30000000000000004"]


def test_sensor_text_writes_null_as_word(spark):
    df = spark.createDataFrame([(None, 85.0), ("th-1", None)], "s string, v double")
    got = [r[0] for r in df.select(sensor_text(F.col("s"), F.col("v"))).collect()]
    assert got == ["SensorReading{sensorId='null', temperature=85.0}",
                   "SensorReading{sensorId='th-1', temperature=null}"]


def test_event_text_keeps_quotes_verbatim(spark):
    # A made-up handle with a quote in it, which is not escaped.
    df = spark.createDataFrame([("o'hara", None, 1000)], "u string, url string, t long")
    got = df.select(event_text(F.col("u"), F.col("url"), F.col("t"))).first()[0]
    assert got == "Event{user='o'hara', url='null', timestamp=1000}"


def test_utc_text_fractions_and_early_times(spark):
    micros = [0, 500_000, 120_000, 1_000, -1, 1_704_067_200_123_400]
    df = spark.createDataFrame([(m,) for m in micros], "us long").select(
        F.timestamp_micros("us").alias("ts"))
    trimmed = [r[0] for r in df.select(utc_text(F.col("ts"))).collect()]
    assert trimmed == [
        "1970-01-01 00:00:00.0",
        "1970-01-01 00:00:00.5",
        "1970-01-01 00:00:00.12",
        "1970-01-01 00:00:00.001",
        "1969-12-31 23:59:59.999",
        "2024-01-01 00:00:00.123",
    ]
    full = [r[0] for r in df.select(utc_text(F.col("ts"), fraction="micros")).collect()]
    assert full[0] == "1970-01-01 00:00:00.0" and full[-1] == "2024-01-01 00:00:00.1234"


def test_utc_text_ignores_session_time_zone(spark):
    ts = dt.datetime(2026, 2, 2, 0, 5, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        assert df.select(utc_text(F.col("ts"))).first()[0] == "2026-02-02 00:05:00.0"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
