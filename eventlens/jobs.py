"""Runnable jobs: read from input locations, write to output locations.

Each job reads its input with a fixed schema (Parquet tables of numbered
lines or records, or plain text files for the line logs), runs the same
DataFrame plan as the query functions in ``eventlens.plans`` and writes its
results: text lines, record tables, quarantine tables for malformed input,
side outputs for late rows, and latest-value tables that merges keep
replay-safe. ``python -m eventlens <job> --help`` lists each job's options.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.render import event_text, pair_text
from eventlens.operators.parse import (
    BEHAVIOR_COLUMNS,
    KEYED_TIME_COLUMNS,
    parse_behavior_lines,
    parse_keyed_time_lines,
    rejected_rows,
    valid_rows,
)
from eventlens.operators.timers import rising_alerts, timer_totals
from eventlens.operators.watermark import route_late
from eventlens.plans.behaviour import hot_items_of, page_views_of, render_hot_items
from eventlens.plans.clicks import last_click_values, merge_latest_urls, url_writes
from eventlens.plans.shop_reports import funnel_of, next_viewed_of, traffic_of
from eventlens.plans.visits import searches_of, visits_of
from eventlens.plans.words import running_counts, tokenize
from eventlens.sinks.files import write_table, write_text
from eventlens.sinks.kv import KeyValueClient, write_latest_values
from eventlens.sinks.latest_table import LatestValueTable
from eventlens.sources.tables import SCHEMAS, spread_small
from eventlens.sources.text import numbered_lines


def _records(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spread_small(spark.read.schema(SCHEMAS[table]).parquet(path))


def parse_behaviors_job(
    spark: SparkSession, log: str, output: str, quarantine: str,
    fmt: str = "parquet", fail_fast: bool = False,
) -> None:
    """Parse a behaviour log into a record table and a quarantine of bad lines."""
    parsed = parse_behavior_lines(spread_small(numbered_lines(spark, log, "line_no", fmt)), fail_fast)
    write_table(valid_rows(parsed, BEHAVIOR_COLUMNS), output)
    write_table(rejected_rows(parsed, "line_no"), quarantine)


def hot_items_report_job(
    spark: SparkSession, log: str, output: str, quarantine: str | None = None,
    fmt: str = "text", n: int = 3,
) -> None:
    """Behaviour log file to page views to sliding windows to one printed report per window.

    Lines are parsed with a quarantine of invalid lines, and page views are
    kept before event time is assigned. Reports are written as text.
    """
    parsed = parse_behavior_lines(spread_small(numbered_lines(spark, log, "line_no", fmt)))
    ranked = hot_items_of(page_views_of(valid_rows(parsed, BEHAVIOR_COLUMNS)), n)
    write_text(render_hot_items(ranked).orderBy("window_start"), "report", output)
    if quarantine:
        write_table(rejected_rows(parsed, "line_no"), quarantine)


def shop_report_job(
    spark: SparkSession, log: str, output: str, quarantine: str, report: str, fmt: str = "parquet"
) -> None:
    """Write a report on a behaviour log as a table, and the lines that do not parse as another.

    ``report`` is ``traffic`` (views and visitors by window), ``funnel`` (viewed, carted
    and bought by item) or ``next-items`` (what is viewed after each item).
    """
    reports = {
        "traffic": lambda records: traffic_of(page_views_of(records)),
        "funnel": funnel_of,
        "next-items": lambda records: next_viewed_of(page_views_of(records)),
    }
    parsed = parse_behavior_lines(spread_small(numbered_lines(spark, log, "line_no", fmt)))
    write_table(reports[report](valid_rows(parsed, BEHAVIOR_COLUMNS)), output)
    write_table(rejected_rows(parsed, "line_no"), quarantine)


def visits_job(spark: SparkSession, clicks: str, output: str, report: str = "visits") -> None:
    """Write the visits of a click feed as a table, or with ``report="searches"`` what searches led to."""
    reports = {"visits": visits_of, "searches": searches_of}
    feed = _records(spark, clicks, "click_events").where(F.col("user").isNotNull()).distinct()
    write_table(reports[report](feed), output)


def word_count_job(
    spark: SparkSession, lines: str, output: str, label: str | None = None, fmt: str = "text"
) -> None:
    """Read a text file, count each word as it goes, write one ``(word,n)`` line per occurrence."""
    words = tokenize(spread_small(numbered_lines(spark, lines, "line_id", fmt)))
    counts = running_counts(words)
    write_text(counts.orderBy("line_id", "pos"), pair_text(F.col("word"), F.col("n")), output, label)


def sample_running_totals_job(spark: SparkSession, samples: str, output: str) -> None:
    """Write the global running ``(total,n)`` of integer samples as text lines, in arrival order."""
    from eventlens.operators.scan import running_aggregates

    rows = _records(spark, samples, "int_samples").where(F.col("value").isNotNull()).select(
        "sample_id", F.col("value").cast("bigint").alias("value"))
    totals = running_aggregates(
        rows, ["sample_id"], {"total": ("sum", "value"), "n": ("count", "value")},
        distinct_on=["sample_id"],
    )
    write_text(totals.orderBy("sample_id"), pair_text(F.col("total"), F.col("n")), output)


def channel_timer_average_job(
    spark: SparkSession, samples: str, output: str, delay_ms: int = 10_000
) -> None:
    """Write each channel's timer averages as text lines ``channel,due_ms,avg``."""
    rows = _records(spark, samples, "int_samples").where(F.col("value").isNotNull()).withColumn(
        "value", F.col("value").cast("bigint"))
    fired = timer_totals(rows, ["channel"], "ts_ms", "sample_id", "value", delay_ms,
                         distinct_on=["sample_id"])
    text = F.concat_ws(",", "channel", F.col("due_ms").cast("string"),
                       (F.col("total") / F.col("n")).cast("string"))
    write_text(fired.orderBy("channel", "due_ms"), text, output)


def sensor_alerts_job(
    spark: SparkSession, readings: str, output: str, duration_ms: int = 1000,
    rule: str = "rising",
) -> None:
    """Write one alert line ``sensor,alert_ms`` per firing (``rule``: rising or above_baseline)."""
    from eventlens.operators.timers import above_baseline_alerts
    from eventlens.plans.sensors import usable

    good = usable(_records(spark, readings, "sensor_readings"))
    if rule == "rising":
        alerts = rising_alerts(good, ["sensor_id"], "ts_ms", "reading_id", "temperature",
                               duration_ms, distinct_on=["reading_id"])
    else:
        alerts = above_baseline_alerts(good.distinct(), ["sensor_id"],
                                       "ts_ms", "reading_id", "temperature", duration_ms)
    write_text(alerts.orderBy("sensor_id", "alert_ms"),
               F.concat_ws(",", "sensor_id", F.col("alert_ms").cast("string")), output)


def keyed_late_routing_job(
    spark: SparkSession, lines: str, output: str, late_output: str, quarantine: str,
    fmt: str = "parquet", delay_ms: int = 0,
) -> None:
    """Parse 'key millis' lines; write on-time records, late records and malformed lines apart."""
    parsed = parse_keyed_time_lines(spread_small(numbered_lines(spark, lines, "line_id", fmt)))
    marked = route_late(valid_rows(parsed, KEYED_TIME_COLUMNS), "line_id", "ts_ms", delay_ms).withColumn(
        "text", pair_text(F.col("key"), F.col("ts_ms")))
    _write_apart(marked, output, late_output)
    write_table(rejected_rows(parsed, "line_id"), quarantine)


def _write_apart(marked: DataFrame, output: str, late_output: str) -> None:
    write_table(marked.where(~F.col("is_late")), output)
    write_table(marked.where(F.col("is_late")), late_output)


def late_rows_job(
    spark: SparkSession, tables_dir: str, output: str, late_output: str, kind: str
) -> None:
    """Write on-time and late rows apart, for ``kind`` clicks, sensors or page views in ``tables_dir``."""
    from eventlens.plans.behaviour import view_late_routing
    from eventlens.plans.clicks import click_late_routing
    from eventlens.plans.sensors import sensor_late_routing

    routing = {"clicks": click_late_routing, "sensors": sensor_late_routing, "views": view_late_routing}[kind]
    _write_apart(routing(spark, tables_dir), output, late_output)


def click_feed_job(spark: SparkSession, clicks: str, output: str, users_only: bool = False) -> None:
    """Write every delivered click as a display line (or only its user)."""
    feed = _records(spark, clicks, "click_events")
    if users_only:
        write_text(feed, F.coalesce(F.col("user"), F.lit("null")), output)
    else:
        write_text(feed, event_text(F.col("user"), F.col("url"), F.col("ts_ms")), output)


def one_user_branches_job(
    spark: SparkSession, clicks: str, records_output: str, text_output: str, user: str
) -> None:
    """Write one user's records to one sink and their display strings to another."""
    matching = _records(spark, clicks, "click_events").where(F.col("user") == F.lit(user))
    write_table(matching, records_output)
    write_text(matching, event_text(F.col("user"), F.col("url"), F.col("ts_ms")), text_output)


def click_url_upsert_job(
    spark: SparkSession, clicks: str, url_table: str, version: int,
    snapshot: str | None = None,
) -> None:
    """Merge clicks into the url table (a latest-value table), as snapshot ``version``.

    ``snapshot`` seeds the table when it has no snapshot yet. Merging the same
    clicks again, under the same or a later version, changes nothing.
    """
    table = LatestValueTable(spark, url_table, ["user"], ["click_id", "updated_at", "url"],
                             ["user", "url", "click_id", "updated_at"])
    if snapshot:
        empty = spark.createDataFrame([], "user string, url string, click_id bigint, updated_at timestamp")
        table.initialize(merge_latest_urls(_records(spark, snapshot, "url_snapshot"), empty))
    table.merge(url_writes(_records(spark, clicks, "click_events")), version)


def click_url_upsert_jdbc(
    spark: SparkSession, clicks: str, url: str, table: str, staging_table: str,
    properties: dict[str, str],
) -> None:
    """Upsert each user's latest click into a SQL table over JDBC.

    Connection details come from the caller. The clicks are reduced by Spark to
    one row per user, written to ``staging_table`` in batches, and merged with a
    single ``MERGE`` that only replaces rows whose stored ``click_id`` is older,
    so replays are harmless. The target needs ``user, url, click_id`` columns.
    """
    from eventlens.operators.latest import latest_by_key

    writes = url_writes(_records(spark, clicks, "click_events"))
    latest = latest_by_key(writes, ["user"], ["click_id", "url"], ["url", "click_id"])
    latest.write.mode("overwrite").jdbc(url, staging_table, properties=properties)
    merge = (
        f'MERGE INTO {table} t USING {staging_table} s ON t."user" = s."user" '
        f'WHEN MATCHED AND (t.click_id IS NULL OR t.click_id < s.click_id) '
        f'THEN UPDATE SET url = s.url, click_id = s.click_id '
        f'WHEN NOT MATCHED THEN INSERT ("user", url, click_id) VALUES (s."user", s.url, s.click_id)'
    )
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge)
        stmt.close()
    finally:
        conn.close()


def latest_table_job(
    spark: SparkSession, source: str, table_path: str, version: int, kind: str
) -> None:
    """Upsert the latest page view per user (``kind='views'``) or reading per sensor (``'sensors'``)."""
    from eventlens.plans.sensors import usable

    if kind == "views":
        parsed = parse_behavior_lines(spread_small(numbered_lines(spark, source, "line_no")))
        rows = page_views_of(valid_rows(parsed, BEHAVIOR_COLUMNS)).select(
            "user_id", "item_id", "ts", "line_no")
        table = LatestValueTable(spark, table_path, ["user_id"], ["line_no"], rows.columns)
    else:
        rows = usable(_records(spark, source, "sensor_readings")).select(
            "sensor_id", "reading_id", "ts_ms", "temperature")
        table = LatestValueTable(spark, table_path, ["sensor_id"], ["ts_ms", "reading_id"],
                                 rows.columns)
    table.merge(rows, version)


def click_kv_job(spark: SparkSession, clicks: str, client_factory: Callable[[], KeyValueClient]) -> None:
    """Write the keys ``user`` and ``url`` of the newest click to a caller-supplied store."""
    write_latest_values(last_click_values(_records(spark, clicks, "click_events")), client_factory)
