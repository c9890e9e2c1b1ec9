"""Keyed and windowed streams give the batch result although rows arrive out of order."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from eventlens.plans import behaviour, samples, sensors
from eventlens.streaming import jobs
from tests.conftest import rows_of
from tests.test_streams import _deliver, _split, _stream_folder

READINGS = "reading_id long, sensor_id string, temperature double, ts_ms long"


def _shuffled_readings() -> list[tuple]:
    """Made-up readings; each arrives up to a minute after later ones."""
    draw = random.Random(5)
    rows = [(i + 1, f"s{i % 3}", float(draw.randint(1, 9)), 1_000_000 + i * 300) for i in range(240)]
    return sorted(rows, key=lambda r: r[3] + draw.randint(0, 60_000))


@pytest.mark.parametrize("parts", [1, 4])
def test_rising_alerts_follow_event_time(spark, scratch, parts):
    tables = _stream_folder(spark, scratch, "sensor_readings", _shuffled_readings(), READINGS, parts)
    streamed = rows_of(jobs.sensor_rising_alerts_stream(spark, tables, max_files_per_trigger=1))
    assert streamed and streamed == rows_of(sensors.sensor_rising_alerts(spark, tables))


def test_timer_averages_follow_event_time_after_a_restart(spark, scratch):
    # Made-up samples out of order.
    rows = [(i, c, int(v), t) for i, c, v, t in _shuffled_readings()]
    schema = "sample_id long, channel string, value int, ts_ms long"
    tables = _stream_folder(spark, scratch, "int_samples", rows[:120], schema, 2)
    work = os.path.join(scratch, "work")
    jobs.channel_timer_average_stream(spark, tables, work_dir=work)
    rest = os.path.join(scratch, "rest")
    spark.createDataFrame(rows[120:], schema).coalesce(1).write.parquet(rest)
    _deliver([os.path.join(rest, f) for f in os.listdir(rest) if f.startswith("part-")],
             os.path.join(tables, "int_samples.parquet"))
    streamed = rows_of(jobs.channel_timer_average_stream(spark, tables, work_dir=work, ended=True))
    assert streamed and streamed == rows_of(samples.channel_timer_average(spark, tables))


def test_late_rows_go_to_a_side_output(spark, scratch):
    # Made-up rows; the third file's first row is an hour or more behind.
    hour = 3_600_000
    rows = [(1, "a", 1.0, 9 * hour), (2, "a", 2.0, 9 * hour + 500), (3, "a", 3.0, 12 * hour), (4, "b", 1.0, 15 * hour),
            (5, "a", 9.0, 8 * hour), (6, "b", 5.0, 16 * hour)]
    for table, job, late, schema in (
            ("sensor_readings", jobs.sensor_rising_alerts_stream, jobs.late_readings, READINGS),
            ("int_samples", jobs.channel_timer_average_stream, jobs.late_samples, "sample_id long, channel string, value int, ts_ms long")):
        data = [(i, k, int(v) if table == "int_samples" else v, t) for i, k, v, t in rows]
        tables, work = os.path.join(scratch, table), os.path.join(scratch, f"work-{table}")
        for part in (data[:2], data[2:4], data[4:]):
            new = os.path.join(scratch, f"{table}-{part[0][0]}")
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(new)
            os.makedirs(f"{tables}/{table}.parquet", exist_ok=True)
            _deliver([os.path.join(new, f) for f in os.listdir(new) if f.startswith("part-")], f"{tables}/{table}.parquet")
            found = job(spark, tables, work_dir=work, ended=part[-1][0] == 6)
        assert found.count() > 0
        assert [r[0] for r in late(spark, work).select(schema.split()[0]).collect()] == [5]


def test_windows_close_when_the_input_ends(spark, sf001):
    assert rows_of(jobs.hot_items_stream(spark, sf001)) == rows_of(behaviour.hot_items(spark, sf001))
    assert rows_of(jobs.sliding_item_counts_stream(spark, sf001)) == rows_of(behaviour.sliding_item_counts(spark, sf001))


def test_baseline_is_the_smallest_id_whatever_file_comes_first(spark, sf001, scratch):
    files, target, tables = _split(spark, sf001, scratch, "sensor_readings", 3)
    _deliver(files[::-1], target)
    streamed = jobs.sensor_above_baseline_alerts_stream(spark, tables, max_files_per_trigger=1)
    first = spark.read.parquet(f"{sf001}/sensor_readings.parquet").where(
        "sensor_id is not null and ts_ms is not null and temperature is not null and not isnan(temperature)")
    first.createOrReplaceTempView("usable_readings")
    want = spark.sql("""select distinct r.sensor_id, r.ts_ms + 1000 from usable_readings r join (
        select sensor_id, min_by(temperature, reading_id) base from usable_readings group by sensor_id) b
        on r.sensor_id = b.sensor_id where r.temperature > b.base""")
    assert rows_of(streamed) == rows_of(want)


def test_word_timers_fire_when_their_time_has_come(spark, sf001):
    later = jobs.word_timer_notices(spark, sf001, delay_ms=3_600_000)
    assert later.where("kind = 'timer_fired'").count() == 0
    times = later.groupBy("kind").agg({"t_ms": "min"}).collect()
    found = {r[0]: r[1] for r in times}
    assert found["timer_set"] - found["arrival"] == 3_600_000
    assert jobs.word_timer_notices(spark, sf001).where("kind = 'timer_fired'").count() > 0


def test_stream_keeps_no_state_for_each_window(spark, scratch):
    tables, hour = os.path.join(scratch, "tables"), 3600
    # Made-up views: the second file has one that is late for most of its windows, and one that is late for all.
    for i, views in enumerate([[("a", 10 * hour), ("b", 11 * hour)], [("a", 10 * hour + 1800), ("a", 9 * hour), ("b", 13 * hour)]]):
        lines = [(10 * i + j, f"1,{item},2,pv,{t}") for j, (item, t) in enumerate(views)]
        new = spark.createDataFrame(lines, "line_no long, line string").coalesce(1)
        new.write.mode("append").parquet(f"{tables}/behavior_lines.parquet")
        work = os.path.join(scratch, "work")
        counts = jobs.sliding_item_counts_stream(spark, tables, work_dir=work, ended=i == 1)
    found = counts.groupBy("item_id").agg(F.sum("views")).collect()
    # At 11:00, windows that end by then have closed: six of the twelve that hold 10:30 have not.
    assert {r[0]: r[1] for r in found} == {"a": 12 + 6, "b": 24}
    assert not os.path.exists(f"{work}/checkpoint/state")
