"""Streams that correct themselves equal their batch forms, however rows fall into micro-batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import clicks, sensors
from eventlens.streaming import corrected
from tests.conftest import rows_of


def write_parts(rows, folder, table, parts):
    """Append ``rows`` to a table folder as one file for each of ``parts``, told by the column ``part``."""
    for part in parts:
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"{table}.parquet"))


@pytest.mark.parametrize("stream, batch, table, key", [
    (corrected.hot_urls_stream, clicks.hot_urls, "click_events", "click_id"),
    (corrected.sensor_timer_average_stream, sensors.sensor_timer_average, "sensor_readings", "reading_id"),
])
def test_result_equals_the_batch_job_after_late_rows_and_a_restart(spark, sf001, scratch, stream, batch, table, key):
    work = os.path.join(scratch, "work")
    # Every file has rows of all times, and copies of a record may fall into different ones.
    rows = spark.read.parquet(f"{sf001}/{table}.parquet").withColumn("part", F.pmod(F.xxhash64(key, F.monotonically_increasing_id()), F.lit(4)))
    rows.persist()
    write_parts(rows, scratch, table, [2, 0])
    assert rows_of(stream(spark, scratch, work, max_files_per_trigger=1)) == rows_of(batch(spark, scratch))
    write_parts(rows, scratch, table, [3, 1])
    assert rows_of(stream(spark, scratch, work)) == rows_of(batch(spark, scratch))
    assert rows_of(stream(spark, scratch, work)) == rows_of(batch(spark, sf001))


def test_registered_form_equals_the_batch_job(spark, sf01):
    assert rows_of(corrected.hot_urls_stream(spark, sf01)) == rows_of(clicks.hot_urls(spark, sf01))
    assert rows_of(corrected.sensor_timer_average_stream(spark, sf01)) == rows_of(sensors.sensor_timer_average(spark, sf01))


def test_windows_are_ranked_before_the_changed_ones_are_picked(spark):
    panes = spark.range(60).selectExpr("id % 20 AS pane", "concat('/', id % 7) AS url", "id + 1 AS clicks")
    touched = spark.range(3, 6).withColumnRenamed("id", "first")
    changed = corrected._changed_rankings(panes, touched, 2)
    plan = changed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Window")
    every = corrected._changed_rankings(panes, spark.range(-11, 20).withColumnRenamed("id", "first"), 2)
    start = F.unix_millis("window_start") / corrected.FIVE_MINUTES_MS
    assert changed.count() == 6
    assert rows_of(changed) == rows_of(every.where(start.isin(3, 4, 5)))


def test_hot_urls_with_null_and_empty_urls_copies_and_ties(spark, scratch):
    hour = corrected.HOUR_MS
    rows = spark.createDataFrame([
        (1, "a", "/x", 0, 0), (1, "a", "/x", 0, 1), (2, "b", "", 10, 0), (3, "c", None, 20, 0), (4, None, "/y", 30, 1),
        (5, "a", "/Y", 5 * hour, 0), (6, "a", "/z", -1, 1), (7, "a", "/z", -1, 1), (8, "d", "/y", hour, 2),
    ], "click_id long, user string, url string, ts_ms long, part int")
    work = os.path.join(scratch, "work")
    for part in range(3):
        write_parts(rows, scratch, "click_events", [part])
        assert rows_of(corrected.hot_urls_stream(spark, scratch, work)) == rows_of(clicks.hot_urls(spark, scratch))


def test_new_pane_counts_are_not_searched_for_needed_ones(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(1, "/x", 0, 0), (2, "/y", 0, 1)], "click_id long, url string, ts_ms long, part int")
    searched, up_to = [], corrected._up_to

    def noted(session, path, columns, batch_id):
        earlier = up_to(session, path, columns, batch_id)
        searched.append(rows_of(earlier.select("url")))
        return earlier

    monkeypatch.setattr(corrected, "_up_to", noted)
    for part in range(2):
        write_parts(rows, scratch, "click_events", [part])
        got = corrected.hot_urls_stream(spark, scratch, f"{scratch}/work")
    assert searched == [[], [("/x",)]]
    assert got.count() == 24
