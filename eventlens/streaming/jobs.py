"""Streaming forms of the jobs: the raw tables read as streams.

Each function starts a Structured Streaming query over a table folder, runs
it until everything that has arrived is processed (``availableNow``), and
returns what the query's sink holds. Every query checkpoints into
``work_dir`` (by default a fresh folder under ``spark.checkpoint.dir``), so
calling a function again with the same ``work_dir`` after new files arrive
resumes where it stopped, and a micro-batch replayed after a failure leaves
the sink unchanged:

* file sinks are exactly-once through their own commit log;
* ``foreachBatch`` sinks write each batch into its own folder with overwrite,
  or merge it into a versioned latest-value table keyed by the batch id;
* stateful operators (de-duplication, aggregation, per-key state) restore
  their state from the checkpoint.

``max_files_per_trigger`` bounds the size of a micro-batch.

Jobs with windows or event-time timers take ``ended``: whether the input ends
with this run, so that the last windows close and the last timers fire. By
default it does when no ``work_dir`` is given, since nothing can resume then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.parse import (
    BEHAVIOR_COLUMNS,
    KEYED_TIME_COLUMNS,
    parse_behavior_lines,
    parse_keyed_time_lines,
    rejected_rows,
    valid_rows,
)
from eventlens.operators.timers import keyed_timer_notices
from eventlens.operators.windows import FIVE_MINUTES_MS, HOUR_MS, panes_to_windows, top_of_panes
from eventlens.plans.behaviour import page_views_of
from eventlens.plans.clicks import last_click_values, merge_latest_urls, render_clicks, url_writes
from eventlens.plans.words import count_words, tokenize
from eventlens.sinks.fanout import fan_out
from eventlens.sinks.files import read_batches, write_batch
from eventlens.sinks.kv import write_latest_values
from eventlens.sinks.latest_table import LatestValueTable
from eventlens.sources.tables import SCHEMAS, check_schemas, is_folder, parts_of, read_table, stream_table, table_files
from eventlens.streaming.runner import new_work_dir, run_available, run_to_end, use_rocksdb_state, with_end


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return (work_dir or new_work_dir(spark, name)).rstrip("/")


def _ends(ended: bool | None, work_dir: str | None) -> bool:
    return work_dir is None if ended is None else ended


def _checkpointed(df: DataFrame, work: str, name: str = "checkpoint"):
    use_rocksdb_state(df.sparkSession)
    return df.writeStream.option("checkpointLocation", f"{work}/{name}")


def parse_behaviors_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse the behaviour log as it arrives: records to one table, bad lines to a quarantine."""
    work = _work(spark, "parse_behaviors_stream", work_dir)
    parsed = parse_behavior_lines(
        stream_table(spark, tables_dir, "behavior_lines", max_files_per_trigger)
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fan_out(batch, [
            lambda b: write_batch(valid_rows(b, BEHAVIOR_COLUMNS), f"{work}/records", batch_id),
            lambda b: write_batch(rejected_rows(b, "line_no"), f"{work}/quarantine", batch_id),
        ])

    run_available(_checkpointed(parsed, work).foreachBatch(each_batch))
    return read_batches(spark, f"{work}/records", BEHAVIOR_COLUMNS)


def behavior_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """The quarantine written by ``parse_behaviors_stream`` into ``work_dir``."""
    return read_batches(spark, f"{work_dir.rstrip('/')}/quarantine", ["line_no", "line", "reason"])


def click_render_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Display strings of every delivered click, written exactly once by a file sink."""
    work = _work(spark, "click_render_stream", work_dir)
    rendered = render_clicks(stream_table(spark, tables_dir, "click_events", max_files_per_trigger))
    run_available(_checkpointed(rendered, work).format("parquet").option("path", f"{work}/lines"))
    return spark.read.parquet(f"{work}/lines").select("click_id", "text")


def _check_arrivals(spark: SparkSession, tables_dir: str, table: str, work: str) -> None:
    """Fail if a file that arrived since the last check lacks the table's schema; ``work`` keeps what was checked."""
    checked = f"{work}/checked"
    arrived = table_files(spark, tables_dir, table)
    if is_folder(spark, checked):
        arrived = arrived.join(spark.read.schema("path string").parquet(checked), "path", "left_anti")
    paths = [row.path for row in arrived.collect()]
    check_schemas(spark, paths, SCHEMAS[table])
    if paths:
        spark.createDataFrame([(path,) for path in paths], "path string").coalesce(1).write.mode("append").parquet(checked)


def _ingest(
    spark: SparkSession, tables_dir: str, table: str, id_col: str, work: str,
    max_files_per_trigger: int | None,
) -> DataFrame:
    _check_arrivals(spark, tables_dir, table, work)
    feed = stream_table(spark, tables_dir, table, max_files_per_trigger)
    # Redeliveries are full copies under the same id; state keeps the ids seen.
    return feed.dropDuplicates([id_col]).withColumn("ts", F.timestamp_millis("ts_ms"))


def ingest_click_events(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The click feed as a typed table, one row per ``click_id``."""
    work = _work(spark, "ingest_click_events", work_dir)
    rows = _ingest(spark, tables_dir, "click_events", "click_id", work, max_files_per_trigger)
    run_available(_checkpointed(rows, work).format("parquet").option("path", f"{work}/table"))
    _check_arrivals(spark, tables_dir, "click_events", work)  # files that came while it ran
    return spark.read.parquet(f"{work}/table").select("click_id", "user", "url", "ts_ms", "ts")


def ingest_int_samples(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Integer samples as a typed table, one row per ``sample_id``."""
    work = _work(spark, "ingest_int_samples", work_dir)
    rows = _ingest(spark, tables_dir, "int_samples", "sample_id", work, max_files_per_trigger)
    run_available(_checkpointed(rows, work).format("parquet").option("path", f"{work}/table"))
    _check_arrivals(spark, tables_dir, "int_samples", work)  # files that came while it ran
    return spark.read.parquet(f"{work}/table").select(
        "sample_id", "channel", "value", "ts_ms", "ts"
    )


SENSOR_COLUMNS = ["reading_id", "sensor_id", "temperature", "ts_ms", "ts"]


def ingest_sensor_readings(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sensor readings as a typed table, one row per ``reading_id``.

    Rows without a sensor or a time go to a quarantine table instead.
    """
    work = _work(spark, "ingest_sensor_readings", work_dir)
    rows = _ingest(spark, tables_dir, "sensor_readings", "reading_id", work, max_files_per_trigger)
    keyed = F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fan_out(batch, [
            lambda b: write_batch(b.where(keyed).select(*SENSOR_COLUMNS), f"{work}/table", batch_id),
            lambda b: write_batch(b.where(~keyed).select(*SENSOR_COLUMNS),
                                  f"{work}/quarantine", batch_id),
        ])

    run_available(_checkpointed(rows, work).foreachBatch(each_batch))
    _check_arrivals(spark, tables_dir, "sensor_readings", work)  # files that came while it ran
    return read_batches(spark, f"{work}/table", SENSOR_COLUMNS)


def word_count_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running word totals kept in state and upserted into a latest-value table per batch."""
    work = _work(spark, "word_count_stream", work_dir)
    words = tokenize(stream_table(spark, tables_dir, "word_lines", max_files_per_trigger))
    totals = count_words(words)
    table = LatestValueTable(spark, f"{work}/table", ["word"], ["n"], ["word", "n"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id + 1)

    run_available(_checkpointed(totals, work).outputMode("update").foreachBatch(each_batch))
    current = table.read()
    return current if current is not None else spark.createDataFrame([], "word string, n bigint")


def running_sum_count_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Global sum and count of distinct samples, kept as one row of streaming state."""
    work = _work(spark, "running_sum_count_stream", work_dir)
    feed = stream_table(spark, tables_dir, "int_samples", max_files_per_trigger)
    totals = (
        feed.where(F.col("value").isNotNull())
        .dropDuplicates(["sample_id"])
        .agg(F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"))
    )
    table = LatestValueTable(spark, f"{work}/table", [], ["n"], ["total", "n"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id + 1)

    run_available(_checkpointed(totals, work).outputMode("update").foreachBatch(each_batch))
    current = table.read()
    return current if current is not None else spark.createDataFrame([], "total bigint, n bigint")


def click_kv_last_value_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, client_factory=None,
) -> DataFrame:
    """Keep the keys ``user`` and ``url`` of the newest click in a key-value store.

    Each micro-batch reduces to its newest click (two rows) and writes them
    with their ``click_id`` stamp, so an older click never overwrites a newer
    one. The store is a latest-value table under ``work_dir``; with
    ``client_factory``, the same writes also go to that client's store.
    """
    work = _work(spark, "click_kv_last_value_stream", work_dir)
    store = LatestValueTable(spark, f"{work}/kv", ["key"], ["click_id"], ["key", "value", "click_id"])
    feed = stream_table(spark, tables_dir, "click_events", max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(last_click_values(batch), batch_id + 1)
        if client_factory:
            write_latest_values(last_click_values(batch), client_factory)

    run_available(_checkpointed(feed, work).foreachBatch(each_batch))
    current = store.read()
    return current.select("key", "value") if current is not None else spark.createDataFrame([], "key string, value string")


URL_COLUMNS = ["user", "url", "click_id", "updated_at"]


def click_url_upsert_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge each micro-batch of clicks into the url table, starting from its snapshot."""
    work = _work(spark, "click_url_upsert_stream", work_dir)
    table = LatestValueTable(
        spark, f"{work}/table", ["user"], ["click_id", "updated_at", "url"], URL_COLUMNS
    )
    table.initialize(merge_latest_urls(
        read_table(spark, tables_dir, "url_snapshot"),
        spark.createDataFrame([], "user string, url string, click_id bigint, updated_at timestamp"),
    ))
    feed = stream_table(spark, tables_dir, "click_events", max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(url_writes(batch), batch_id + 1)

    run_available(_checkpointed(feed, work).foreachBatch(each_batch))
    return table.read().select("user", "url", "click_id")


def keyed_timers_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Notices as records arrive, and one firing per distinct key and due time.

    Firings are de-duplicated by streaming state over ``(key, t)``, so a timer
    set again for a time that already fired does not fire twice, and a timer
    set for a time the stream has passed still fires (nothing is dropped as late).
    """
    work = _work(spark, "keyed_timers_stream", work_dir)
    records = valid_rows(
        parse_keyed_time_lines(
            stream_table(spark, tables_dir, "keyed_time_lines", max_files_per_trigger)
        ),
        KEYED_TIME_COLUMNS,
    )
    notices = keyed_timer_notices(records, "key", "ts_ms", "line_id").where(
        F.col("kind") != "timer_fired"
    )
    fired = records.select("key", F.col("ts_ms").alias("t")).dropDuplicates(["key", "t"]).select(
        F.lit("timer_fired").alias("kind"), F.lit(None).cast("bigint").alias("line_id"), "key", "t"
    )
    run_available(_checkpointed(notices, work, "checkpoint-notices").format("parquet")
                  .option("path", f"{work}/notices"))
    run_available(_checkpointed(fired, work, "checkpoint-fired").format("parquet")
                  .option("path", f"{work}/fired"))
    cols = ["kind", "line_id", "key", "t"]
    return spark.read.parquet(f"{work}/notices").select(*cols).unionByName(
        spark.read.parquet(f"{work}/fired").select(*cols)
    )


def _views_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None):
    parsed = parse_behavior_lines(
        stream_table(spark, tables_dir, "behavior_lines", max_files_per_trigger)
    )
    return page_views_of(valid_rows(parsed, BEHAVIOR_COLUMNS))


def _run_windows(
    spark: SparkSession, tables_dir: str, work: str, max_files_per_trigger: int | None, delay: str, ended: bool, count,
) -> DataFrame:
    """What ``count`` makes of the panes of all windows (``pane, item_id, views``), for each once the watermark closes it.

    A micro-batch writes its views counted by five-minute pane, and then the windows that its views close.
    These are summed from the panes of all batches, so a view costs one counter and not one in each of its
    windows. A view whose windows have all closed is left out; otherwise it counts toward those still open.
    The watermark is a one-row table versioned by batch, so a batch that is repeated closes the same windows.
    """
    views = _views_stream(spark, tables_dir, max_files_per_trigger)
    marks = LatestValueTable(spark, f"{work}/watermark", [], ["watermark_ms"], ["watermark_ms"])

    def first_open(version: int) -> int | None:
        """The first pane of the earliest window that is open after the batches before ``version``."""
        mark = marks.read(before=version)
        row = mark.first() if mark is not None else None
        return None if row is None else (row["watermark_ms"] - HOUR_MS) // FIVE_MINUTES_MS + 1

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        opened = first_open(batch_id + 1)
        reach = HOUR_MS // FIVE_MINUTES_MS - 1
        pane = F.floor(F.unix_millis("ts") / F.lit(FIVE_MINUTES_MS)).cast("long")
        counted = batch.groupBy(pane.alias("pane"), "item_id").agg(
            F.count(F.lit(1)).alias("views"), F.max(F.unix_millis("ts")).alias("last_ms"))
        write_batch(counted if opened is None else counted.where(F.col("pane") >= opened), f"{work}/panes", batch_id)
        panes = read_batches(batch.sparkSession, f"{work}/panes", ["batch", "pane", "item_id", "views", "last_ms"]).where(
            F.col("batch") <= batch_id)
        newest = F.timestamp_millis(F.max("last_ms")) - F.expr(f"interval '{delay}'")
        marks.merge(panes.where(F.col("batch") == batch_id).agg(F.unix_millis(newest).alias("watermark_ms")).where(
            F.col("watermark_ms").isNotNull()), batch_id + 1)
        still_open = first_open(batch_id + 2)
        # Without any view yet, both are null and no window is closing.
        before, after = F.lit(opened).cast("long"), F.lit(still_open).cast("long")
        closing = panes.where((F.col("pane") < after + reach) & (before.isNull() | (F.col("pane") >= before)))
        counts = count(closing.select("pane", "item_id", "views"), parts_of(closing))
        first = F.unix_millis("window_start") / F.lit(FIVE_MINUTES_MS)
        write_batch(counts.where((first < after) & (before.isNull() | (first >= before))), f"{work}/closed", batch_id)

    run_to_end(_checkpointed(with_end(views, work), work).foreachBatch(each_batch), views, "ts", work, ended)
    return read_batches(spark, f"{work}/closed", ["*"]).drop("batch")


def sliding_item_counts_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, delay: str = "0 seconds", ended: bool | None = None,
) -> DataFrame:
    """Per-window item counts, written once when the watermark closes a window.

    Views behind the watermark do not count toward windows that have already
    closed. Windows stay open until later data, or the end of the input, moves
    the watermark past them.
    """
    work = _work(spark, "sliding_item_counts_stream", work_dir)
    return _run_windows(
        spark, tables_dir, work, max_files_per_trigger, delay, _ends(ended, work_dir),
        lambda panes, parts: panes_to_windows(panes, ["item_id"], HOUR_MS, FIVE_MINUTES_MS, "views", parts=parts))


HOT_ITEM_COLUMNS = ["window_start", "window_end", "rank", "item_id", "views"]


def hot_items_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, delay: str = "0 seconds", n: int = 3, ended: bool | None = None,
) -> DataFrame:
    """Top items per sliding window on the streamed log.

    All of a window's counts are there in the micro-batch that closes it, so
    ranking them then sees every item of it.
    """
    work = _work(spark, "hot_items_stream", work_dir)
    return _run_windows(
        spark, tables_dir, work, max_files_per_trigger, delay, _ends(ended, work_dir),
        lambda panes, parts: top_of_panes(panes, ["item_id"], "views", ["item_id"], n, parts=parts).select(*HOT_ITEM_COLUMNS))


ROUTED_COLUMNS = ["line_id", "key", "ts_ms", "is_late", "text"]


def keyed_late_routing_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route 'key millis' records to on-time and late outputs with a per-batch watermark.

    The watermark for a micro-batch is the largest time of all earlier batches
    minus 1 ms; it is kept as a one-row table versioned by batch id, so a
    replayed batch sees the same watermark. Rows stay distributed; only the
    watermark value reaches the driver.
    """
    from eventlens.functions.render import pair_text

    work = _work(spark, "keyed_late_routing_stream", work_dir)
    records = valid_rows(
        parse_keyed_time_lines(
            stream_table(spark, tables_dir, "keyed_time_lines", max_files_per_trigger)
        ),
        KEYED_TIME_COLUMNS,
    )
    marks = LatestValueTable(spark, f"{work}/max_time", [], ["max_ms"], ["max_ms"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        previous = marks.read(before=batch_id + 1)
        row = previous.first() if previous is not None else None
        prev_max = row["max_ms"] if row is not None else None
        watermark = F.lit(prev_max - 1 if prev_max is not None else None).cast("bigint")
        routed = batch.select(
            "line_id", "key", "ts_ms",
            F.coalesce(F.col("ts_ms") < watermark, F.lit(False)).alias("is_late"),
            pair_text(F.col("key"), F.col("ts_ms")).alias("text"),
        )
        fan_out(routed, [
            lambda b: write_batch(b.where(~F.col("is_late")), f"{work}/on_time", batch_id),
            lambda b: write_batch(b.where(F.col("is_late")), f"{work}/late", batch_id),
            lambda b: marks.merge(b.agg(F.max("ts_ms").alias("max_ms")).where(
                F.col("max_ms").isNotNull()), batch_id + 1),
        ])

    run_available(_checkpointed(records, work).foreachBatch(each_batch))
    return read_batches(spark, f"{work}/on_time", ROUTED_COLUMNS).unionByName(
        read_batches(spark, f"{work}/late", ROUTED_COLUMNS)
    )


def _usable_readings(stream: DataFrame) -> DataFrame:
    from eventlens.plans.sensors import usable

    return usable(stream).dropDuplicates(["reading_id"])


def running_word_count_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The count so far of each word at every occurrence, as lines arrive.

    Each word's count lives in the state store; within a micro-batch a word's
    occurrences are taken in ``(line_id, pos)`` order.
    """
    from pyspark.sql import types as T

    from eventlens.streaming.stateful import RunningCount, keyed_state_stream

    work = _work(spark, "running_word_count_stream", work_dir)
    occurrences = tokenize(stream_table(spark, tables_dir, "word_lines", max_files_per_trigger))
    processor = RunningCount(
        [T.StructField("word", T.StringType())],
        [T.StructField("line_id", T.LongType()), T.StructField("pos", T.IntegerType())],
    )
    counted = keyed_state_stream(occurrences, ["word"], ["line_id", "pos"], processor)
    run_available(_checkpointed(counted, work).format("parquet").option("path", f"{work}/counts"))
    return spark.read.parquet(f"{work}/counts").select("line_id", "pos", "word", "n")


def sensor_above_baseline_alerts_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, duration_ms: int = 1000,
) -> DataFrame:
    """Alerts for readings above each sensor's first-arrived reading, kept across restarts.

    A later micro-batch may bring a reading with a smaller ``reading_id``, which
    moves the baseline. So each batch writes its first reading per sensor and its
    highest per sensor and time, and alerts follow from both when they are read.
    """
    from eventlens.plans.sensors import usable

    work = _work(spark, "sensor_above_baseline_alerts_stream", work_dir)
    readings = usable(stream_table(spark, tables_dir, "sensor_readings", max_files_per_trigger))

    def first(rows: DataFrame) -> DataFrame:
        earliest = F.min_by(F.struct("reading_id", "temperature"), "reading_id").alias("r")
        return rows.groupBy("sensor_id").agg(earliest).select("sensor_id", "r.*")

    def highest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sensor_id", "ts_ms").agg(F.max("temperature").alias("highest"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fan_out(batch, [
            lambda b: write_batch(first(b), f"{work}/first", batch_id),
            lambda b: write_batch(highest(b), f"{work}/highest", batch_id),
        ])

    run_available(_checkpointed(readings, work).foreachBatch(each_batch))
    baselines = first(read_batches(spark, f"{work}/first", ["sensor_id", "reading_id", "temperature"]))
    peaks = highest(read_batches(spark, f"{work}/highest", ["sensor_id", "ts_ms", "highest"]).withColumnRenamed(
        "highest", "temperature"))
    return peaks.join(baselines, "sensor_id").where(F.col("highest") > F.col("temperature")).select(
        "sensor_id", (F.col("ts_ms") + duration_ms).alias("alert_ms"))


def sensor_rising_alerts_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, duration_ms: int = 1000,
    delay: str = "2 minutes", ended: bool | None = None,
) -> DataFrame:
    """Rising-temperature alerts with per-sensor state and event-time timers.

    Readings up to ``delay`` behind the newest one of earlier micro-batches are
    still taken in their order; a pending timer fires when the watermark passes it.
    Later ones that no longer fit in go to a side output, see ``late_readings``.
    """
    from eventlens.streaming.stateful import RisingAlert, keyed_state_stream, on_time_rows

    work = _work(spark, "sensor_rising_alerts_stream", work_dir)
    readings = _usable_readings(
        stream_table(spark, tables_dir, "sensor_readings", max_files_per_trigger)
    ).withColumn("ts", F.timestamp_millis("ts_ms"))
    processor = RisingAlert("ts_ms", "temperature", "sensor_id", duration_ms)
    alerts = keyed_state_stream(
        with_end(readings, work), ["sensor_id"], ["ts_ms", "reading_id"], processor, event_time="ts", delay=delay
    )
    run_to_end(_checkpointed(alerts, work).format("parquet").option("path", f"{work}/alerts"), readings, "ts", work,
               _ends(ended, work_dir))
    return on_time_rows(spark.read.parquet(f"{work}/alerts")).select("sensor_id", "alert_ms")


def late_readings(spark: SparkSession, work_dir: str) -> DataFrame:
    """The readings that came too late for ``sensor_rising_alerts_stream`` in ``work_dir``."""
    from eventlens.streaming.stateful import late_rows

    return late_rows(spark.read.parquet(f"{work_dir.rstrip('/')}/alerts"))


def channel_timer_average_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, delay_ms: int = 10_000,
    delay: str = "1 hour", ended: bool | None = None,
) -> DataFrame:
    """Per-channel timer averages with totals, count and due time kept as state.

    Samples that come too late to be taken in their order go to a side output,
    see ``late_samples``.
    """
    from eventlens.streaming.stateful import TimerAverage, keyed_state_stream, on_time_rows

    work = _work(spark, "channel_timer_average_stream", work_dir)
    feed = stream_table(spark, tables_dir, "int_samples", max_files_per_trigger)
    samples = (
        feed.where(F.col("value").isNotNull())
        .dropDuplicates(["sample_id"])
        .withColumn("value", F.col("value").cast("bigint"))
        .withColumn("ts", F.timestamp_millis("ts_ms"))
    )
    processor = TimerAverage("ts_ms", "value", "channel", delay_ms)
    fired = keyed_state_stream(
        with_end(samples, work), ["channel"], ["ts_ms", "sample_id"], processor, event_time="ts", delay=delay
    )
    run_to_end(_checkpointed(fired, work).format("parquet").option("path", f"{work}/averages"), samples, "ts", work,
               _ends(ended, work_dir))
    return on_time_rows(spark.read.parquet(f"{work}/averages")).select("channel", "due_ms", "total", "n", "avg")


def late_samples(spark: SparkSession, work_dir: str) -> DataFrame:
    """The samples that came too late for ``channel_timer_average_stream`` in ``work_dir``."""
    from eventlens.streaming.stateful import late_rows

    return late_rows(spark.read.parquet(f"{work_dir.rstrip('/')}/averages"))


WORD_NOTICE_COLUMNS = ["kind", "line_id", "pos", "word", "t_ms", "text"]


def word_timer_notices(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None,
    max_files_per_trigger: int | None = None, delay_ms: int = 0,
) -> DataFrame:
    """Per word: an arrival notice, the word, and a timer registration at processing time.

    Each micro-batch stamps its words with the processing time at which it
    runs; every word sets a timer for that time plus ``delay_ms``, and the timer
    of each distinct word and time fires once: its notice can be read as soon as
    its time has come.
    """
    work = _work(spark, "word_timer_notices", work_dir)
    occurrences = tokenize(stream_table(spark, tables_dir, "word_lines", max_files_per_trigger))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        now = F.unix_millis(F.current_timestamp())
        due = now + F.lit(delay_ms)
        stamped = batch.select("line_id", "pos", "word", now.alias("now"), due.alias("due"))
        notices = stamped.select(
            F.explode(F.array(
                F.struct(F.lit("arrival").alias("kind"), F.col("now").alias("t_ms"),
                         F.concat(F.lit("arrival at "), F.col("now").cast("string")).alias("text")),
                F.struct(F.lit("key").alias("kind"), F.col("now").alias("t_ms"), F.col("word").alias("text")),
                F.struct(F.lit("timer_set").alias("kind"), F.col("due").alias("t_ms"),
                         F.concat(F.lit("timer registered for "), F.col("due").cast("string")).alias("text")),
            )).alias("x"),
            "line_id", "pos", "word",
        ).select("x.kind", "line_id", "pos", "word", "x.t_ms", "x.text")
        fired = stamped.select("word", F.col("due").alias("t_ms")).distinct().select(
            F.lit("timer_fired").alias("kind"), F.lit(None).cast("bigint").alias("line_id"),
            F.lit(None).cast("int").alias("pos"), "word", "t_ms",
            F.concat(F.lit("timer fired at "), F.col("t_ms").cast("string")).alias("text"),
        )
        write_batch(notices.unionByName(fired), f"{work}/notices", batch_id)

    run_available(_checkpointed(occurrences, work).foreachBatch(each_batch))
    due = (F.col("kind") != "timer_fired") | (F.col("t_ms") <= F.unix_millis(F.current_timestamp()))
    return read_batches(spark, f"{work}/notices", WORD_NOTICE_COLUMNS).where(due)
