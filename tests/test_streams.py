"""Streams give the batch result after restarts and replayed micro-batches."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from eventlens.plans import behaviour, clicks, keyed_lines, samples, words
from eventlens.streaming import jobs
from tests.conftest import rows_of

ORDER = {
    "behavior_lines": "line_no",
    "click_events": "click_id",
    "int_samples": "sample_id",
    "word_lines": "line_id",
    "keyed_time_lines": "line_id",
    "sensor_readings": "reading_id",
}


def _split(spark, sf_dir, scratch, table, parts=4):
    """Copy a table into ``parts`` files ordered by arrival, as a folder of arriving files."""
    staged = os.path.join(scratch, "staged", f"{table}.parquet")
    df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    df.repartitionByRange(parts, ORDER[table]).write.parquet(staged)
    files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
    target = os.path.join(scratch, "tables", f"{table}.parquet")
    os.makedirs(target)
    if table == "click_events":
        shutil.copy(f"{sf_dir}/url_snapshot.parquet", os.path.join(scratch, "tables"))
    return files, target, os.path.join(scratch, "tables")


def _deliver(files, target):
    """Copy files in arrival order; the file source orders them by modification time."""
    start = len(os.listdir(target))
    for i, f in enumerate(files, start):
        dest = os.path.join(target, f"part-{i:03d}-{os.path.basename(f)}")
        shutil.copy(f, dest)
        stamp = 1_700_000_000 + 60 * i
        os.utime(dest, (stamp, stamp))


def _drop_last_commit(work):
    commits = sorted(glob.glob(os.path.join(work, "checkpoint*", "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


CASES = {
    "parse_behaviors_stream": ("behavior_lines", behaviour.parse_behaviors),
    "word_count_stream": ("word_lines", words.word_count),
    "click_url_upsert_stream": ("click_events", clicks.click_url_upsert),
    "click_kv_last_value_stream": ("click_events", clicks.click_kv_last_value),
    "click_render_stream": ("click_events", clicks.click_feed_render),
    "keyed_timers_stream": ("keyed_time_lines", keyed_lines.keyed_timers),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_restart_and_replay_match_batch(spark, sf01, scratch, name):
    table, batch_job = CASES[name]
    files, target, tables = _split(spark, sf01, scratch, table)
    work = os.path.join(scratch, "work")
    job = getattr(jobs, name)
    _deliver(files[:2], target)
    job(spark, tables, work_dir=work, max_files_per_trigger=1)
    _deliver(files[2:], target)
    first = rows_of(job(spark, tables, work_dir=work, max_files_per_trigger=1))
    _drop_last_commit(work)
    replayed = rows_of(job(spark, tables, work_dir=work, max_files_per_trigger=1))
    want = rows_of(batch_job(spark, tables))
    assert first == want
    assert replayed == want


def test_running_sum_count_stream_counts_each_sample_once(spark, sf01, scratch):
    files, target, tables = _split(spark, sf01, scratch, "int_samples")
    work = os.path.join(scratch, "work")
    _deliver(files[:1], target)
    jobs.running_sum_count_stream(spark, tables, work_dir=work, max_files_per_trigger=1)
    _deliver(files[1:], target)
    got = jobs.running_sum_count_stream(spark, tables, work_dir=work, max_files_per_trigger=1)
    last = samples.sample_running_totals(spark, sf01).orderBy(F.desc("sample_id")).first()
    assert rows_of(got) == [(last["total"], last["n"])]


def test_ingest_click_events_once_per_click(spark, sf01, scratch):
    files, target, tables = _split(spark, sf01, scratch, "click_events")
    work = os.path.join(scratch, "work")
    _deliver(files[:2], target)
    jobs.ingest_click_events(spark, tables, work_dir=work, max_files_per_trigger=1)
    _deliver(files[2:], target)
    got = jobs.ingest_click_events(spark, tables, work_dir=work, max_files_per_trigger=1)
    want = spark.read.parquet(f"{sf01}/click_events.parquet").distinct().withColumn(
        "ts", F.timestamp_millis("ts_ms"))
    assert rows_of(got) == rows_of(want.select(*got.columns))


def test_keyed_late_routing_stream_keeps_every_record(spark, sf01, scratch):
    files, target, tables = _split(spark, sf01, scratch, "keyed_time_lines")
    _deliver(files, target)
    got = jobs.keyed_late_routing_stream(spark, tables, max_files_per_trigger=1)
    batch = keyed_lines.keyed_late_routing(spark, tables)
    assert rows_of(got.select("line_id", "key", "ts_ms")) == rows_of(
        batch.select("line_id", "key", "ts_ms"))
    # A per-batch watermark lags the per-row one, so it never flags more rows.
    assert got.where("is_late").count() <= batch.where("is_late").count()


def test_running_word_count_stream_restart(spark, sf01, scratch):
    files, target, tables = _split(spark, sf01, scratch, "word_lines")
    work = os.path.join(scratch, "work")
    _deliver(files[:2], target)
    jobs.running_word_count_stream(spark, tables, work_dir=work, max_files_per_trigger=1)
    _deliver(files[2:], target)
    got = jobs.running_word_count_stream(spark, tables, work_dir=work, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(words.running_word_count(spark, tables))


def test_text_line_stream_to_labelled_text_sink(spark, scratch):
    from eventlens.sinks.files import stream_text
    from eventlens.sources.text import line_stream
    from eventlens.streaming.runner import run_available

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "a.txt"), "w") as fh:
        fh.write("hello java\nhello world\r\n")
    lines = line_stream(spark, inbox)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_available(stream_text(lines, "line", out, ck, label="in"))
    with open(os.path.join(inbox, "b.txt"), "w") as fh:
        fh.write("last line\n")
    run_available(stream_text(lines, "line", out, ck, label="in"))
    got = sorted(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert got == ["in> hello java", "in> hello world\r", "in> last line"]


def _stream_folder(spark, scratch, table, rows, schema, parts):
    folder = os.path.join(scratch, "tables", f"{table}.parquet")
    os.makedirs(folder)
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = spark.createDataFrame(rows[i * size:(i + 1) * size], schema)
        staged = os.path.join(scratch, "staged", f"{table}-{i}")
        chunk.coalesce(1).write.parquet(staged)
        files = glob.glob(os.path.join(staged, "part-*.parquet"))
        _deliver(files, folder)
    return os.path.join(scratch, "tables")


def test_event_time_streams_match_batch_on_ordered_input(spark, scratch):
    from eventlens.plans import sensors as sensor_jobs

    # Made-up readings in time order; the last sensor's reading lies a day later,
    # moving the watermark past every pending timer.
    rows, rid = [], 1
    for sensor, temps in [("s1", [1, 2, 3, 3, 4, 2, 5]), ("s2", [5, 4, 6, 7, 7, 1])]:
        for k, temp in enumerate(temps):
            rows.append((rid, sensor, float(temp), 1_000_000 + k * 400 + (sensor == "s2")))
            rid += 1
    rows.sort(key=lambda r: r[3])
    rows.append((rid, "later", 1.0, 1_000_000 + 86_400_000))
    tables = _stream_folder(
        spark, scratch, "sensor_readings", rows,
        "reading_id long, sensor_id string, temperature double, ts_ms long", parts=3,
    )
    streamed = jobs.sensor_rising_alerts_stream(spark, tables, max_files_per_trigger=1)
    batch = sensor_jobs.sensor_rising_alerts(spark, tables)
    assert batch.count() > 0
    assert rows_of(streamed) == rows_of(batch)


def test_timer_average_stream_matches_batch_on_ordered_input(spark, scratch):
    # Made-up samples in time order, with a far later sample on another channel.
    rows = [(i + 1, "a" if i % 3 else "b", (i * 37) % 100, 1_000_000 + i * 4_000)
            for i in range(30)]
    rows.append((31, "later", 1, 1_000_000 + 86_400_000))
    tables = _stream_folder(
        spark, scratch, "int_samples", rows,
        "sample_id long, channel string, value int, ts_ms long", parts=3,
    )
    streamed = jobs.channel_timer_average_stream(spark, tables, max_files_per_trigger=1)
    batch = samples.channel_timer_average(spark, tables).where("channel != 'later'")
    assert batch.count() > 0
    assert rows_of(streamed.where("channel != 'later'")) == rows_of(batch)
