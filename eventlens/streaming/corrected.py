"""Streams whose output is corrected when late rows arrive.

A late row never comes too late here: what it changes is computed anew and takes
the place of what an earlier micro-batch gave out. Each micro-batch adds to two tables.
One holds what later corrections need (counts by five-minute pane, readings). The other
holds results, as *revisions*: a revision covers a window, or a sensor from some time on,
and is replaced by any later one that covers the same. ``hot_urls`` and ``timer_averages``
read the results in force.

Both tables are written by batch number with overwrite, and a batch reads those of earlier
numbers only, so a batch that is repeated after a failure writes the same rows again. State is
kept for record ids only, which may be delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.timers import timer_totals
from eventlens.operators.windows import FIVE_MINUTES_MS, HOUR_MS, pane_counts, panes_to_windows, top_n
from eventlens.plans.sensors import EXACT_SUM, TIMER_DELAY_MS, usable
from eventlens.sinks.files import read_batches, write_batch
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import new_work_dir, run_available, use_rocksdb_state

PANE_COLUMNS = ["pane", "url", "clicks"]
HOT_URL_COLUMNS = ["window_start", "window_end", "rank", "url", "clicks"]
READING_COLUMNS = ["sensor_id", "reading_id", "ts_ms", "temp"]
AVERAGE_COLUMNS = ["sensor_id", "due_ms", "n", "total"]


def _process(stream: DataFrame, work: str, each_batch) -> None:
    use_rocksdb_state(stream.sparkSession)
    run_available(stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(each_batch))


def _up_to(spark: SparkSession, path: str, columns: list[str], batch_id: int) -> DataFrame:
    """What batches up to ``batch_id`` have written; later folders can only stem from an attempt that failed."""
    return read_batches(spark, path, [*columns, "batch"]).where(F.col("batch") <= batch_id).select(*columns)


def hot_urls_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, n: int = 3,
) -> DataFrame:
    """The ``n`` most-clicked urls of every sliding one-hour window, however late clicks arrive.

    A micro-batch counts its clicks by pane and ranks the windows anew that those panes
    belong to, from the counts of all batches.
    """
    work = (work_dir or new_work_dir(spark, "hot_urls_stream")).rstrip("/")
    feed = stream_table(spark, tables_dir, "click_events", max_files_per_trigger)
    clicks = feed.where(F.col("url").isNotNull()).dropDuplicates(["click_id"]).select("url", "ts_ms")
    reach = HOUR_MS // FIVE_MINUTES_MS - 1

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(pane_counts(batch, F.col("ts_ms"), ["url"], FIVE_MINUTES_MS, "clicks"), f"{work}/panes", batch_id)
        new = read_batches(session, f"{work}/panes", [*PANE_COLUMNS, "batch"]).where(F.col("batch") == batch_id).drop("batch")
        # Panes, and windows by their first pane: a few for every hour that the batch touches.
        touched = new.select(F.explode(F.sequence(F.col("pane") - reach, F.col("pane"))).alias("first")).distinct()
        needed = touched.select(F.explode(F.sequence(F.col("first"), F.col("first") + reach)).alias("pane")).distinct()
        # Of new panes all are needed, so only earlier ones are searched.
        earlier = _up_to(session, f"{work}/panes", PANE_COLUMNS, batch_id - 1).join(needed, "pane", "left_semi")
        write_batch(_changed_rankings(new.unionByName(earlier), touched, n), f"{work}/ranked", batch_id)

    _process(clicks, work, each_batch)
    return hot_urls(spark, work)


def _changed_rankings(panes: DataFrame, touched: DataFrame, n: int) -> DataFrame:
    """The ``n`` most-clicked urls of the windows whose first pane ``touched`` names, from counts by pane.

    ``panes`` also reach into neighbouring windows. These are left out once ranked: then only a few
    rows of each window are joined, and not one for every url in it.
    """
    counts = panes_to_windows(panes, ["url"], HOUR_MS, FIVE_MINUTES_MS, "clicks")
    ranked = top_n(counts, ["window_start"], "clicks", ["url"], n)
    starts = touched.select(F.expr(f"try_multiply(first, {FIVE_MINUTES_MS}L)").alias("start_ms"))
    changed = ranked.join(starts, F.unix_millis("window_start") == F.col("start_ms"), "left_semi")
    return changed.select(*HOT_URL_COLUMNS)


def hot_urls(spark: SparkSession, work_dir: str) -> DataFrame:
    """The rankings in force of ``hot_urls_stream`` in ``work_dir``: each window's latest."""
    rows = read_batches(spark, f"{work_dir.rstrip('/')}/ranked", [*HOT_URL_COLUMNS, "batch"])
    latest = F.max("batch").over(Window.partitionBy("window_start"))
    return rows.withColumn("latest", latest).where(F.col("batch") == F.col("latest")).select(*HOT_URL_COLUMNS)


def sensor_timer_average_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, delay_ms: int = TIMER_DELAY_MS,
) -> DataFrame:
    """Per sensor, the cumulative average temperature emitted by a re-arming timer, however late readings arrive.

    A firing depends on earlier readings only. So a sensor's chain of timers holds up to its last firing at
    or before the first new reading, and is computed anew from there: its number and total of
    readings are carried on, and only later readings are read again. The timer that is still pending fires
    too; if a later reading comes before its time, that firing is corrected like any other.
    """
    work = (work_dir or new_work_dir(spark, "sensor_timer_average_stream")).rstrip("/")
    feed = stream_table(spark, tables_dir, "sensor_readings", max_files_per_trigger)
    readings = usable(feed).dropDuplicates(["reading_id"]).select(
        "sensor_id", "reading_id", "ts_ms", F.col("temperature").cast(EXACT_SUM).alias("temp"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, f"{work}/readings", batch_id)
        new = read_batches(session, f"{work}/readings", ["sensor_id", "ts_ms", "batch"]).where(F.col("batch") == batch_id)
        first = new.groupBy("sensor_id").agg(F.min("ts_ms").alias("first_ms"))
        held = first
        if batch_id > 0:
            before = _averages(session, work, batch_id - 1).join(first, "sensor_id").where(F.col("due_ms") <= F.col("first_ms"))
            last = before.groupBy("sensor_id").agg(F.max_by(F.struct("due_ms", "n", "total"), "due_ms").alias("last"))
            held = first.join(last, "sensor_id", "left")
        else:
            held = first.withColumn("last", F.lit(None).cast(f"struct<due_ms: bigint, n: bigint, total: {EXACT_SUM}>"))
        write_batch(held.select("sensor_id", F.col("last.due_ms").alias("after_ms"), F.coalesce("last.n", F.lit(0)).alias("n"),
                                F.col("last.total").alias("total")), f"{work}/revisions", batch_id)
        revised = _revisions(session, work).where(F.col("batch") == batch_id).drop("batch").withColumnsRenamed(
            {"n": "n_before", "total": "total_before"})
        again = _up_to(session, f"{work}/readings", READING_COLUMNS, batch_id).join(revised, "sensor_id").where(
            F.col("after_ms").isNull() | (F.col("ts_ms") >= F.col("after_ms"))).select(*READING_COLUMNS)
        fired = timer_totals(again, ["sensor_id"], "ts_ms", "reading_id", "temp", delay_ms).join(revised, "sensor_id")
        total = F.coalesce("total_before", F.lit(0).cast(EXACT_SUM)) + F.col("total")
        write_batch(fired.select("sensor_id", "due_ms", (F.col("n") + F.col("n_before")).alias("n"), total.cast(EXACT_SUM).alias("total")),
                    f"{work}/averages", batch_id)

    _process(readings, work, each_batch)
    return timer_averages(spark, work)


def _revisions(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/revisions", ["sensor_id", "after_ms", "n", "total", "batch"])


def _averages(spark: SparkSession, work: str, batch_id: int | None = None) -> DataFrame:
    """The firings in force after ``batch_id``, or after the last batch: those no later revision of their sensor covers."""
    fired = read_batches(spark, f"{work}/averages", [*AVERAGE_COLUMNS, "batch"])
    revised = _revisions(spark, work).select("sensor_id", "after_ms", F.col("batch").alias("by"))
    if batch_id is not None:
        fired, revised = fired.where(F.col("batch") <= batch_id), revised.where(F.col("by") <= batch_id)
    # One list for each sensor, of the batches that brought readings of it.
    covers = revised.groupBy("sensor_id").agg(F.collect_list(F.struct("by", "after_ms")).alias("covers"))
    replaced = F.exists("covers", lambda c: (c["by"] > F.col("batch")) & (
        c["after_ms"].isNull() | (c["after_ms"] < F.col("due_ms"))))
    return fired.join(covers, "sensor_id").where(~replaced).select(*AVERAGE_COLUMNS)


def timer_averages(spark: SparkSession, work_dir: str) -> DataFrame:
    """The averages in force of ``sensor_timer_average_stream`` in ``work_dir``."""
    return _averages(spark, work_dir.rstrip("/")).select(
        "sensor_id", "due_ms", "n", (F.col("total").cast("double") / F.col("n")).alias("avg_temp"))
