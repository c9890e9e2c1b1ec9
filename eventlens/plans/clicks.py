"""Jobs over the click feed (``click_events``: ``click_id, user, url, ts_ms``).

The feed carries redeliveries: full copies of an earlier row under the same
``click_id``. Jobs that count or order clicks take one row per ``click_id``;
jobs that print the feed keep every row as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.render import as_text, event_text
from eventlens.operators.latest import latest_by_key
from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, running_aggregates
from eventlens.operators.watermark import route_late
from eventlens.operators.windows import top_in_sliding_windows
from eventlens.sources.tables import parts_of, read_table


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_events")


def click_feed_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered click as ``Event{user='U', url='X', timestamp=T}``."""
    return render_clicks(clicks(spark, tables_dir))


def render_clicks(df: DataFrame) -> DataFrame:
    """``click_id, text`` for each row; stateless, so it also runs on streams."""
    return df.select(
        "click_id", event_text(F.col("user"), F.col("url"), F.col("ts_ms")).alias("text")
    )


def click_feed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user of every delivered click, duplicates and nulls kept."""
    return clicks(spark, tables_dir).select("click_id", "user")


def one_user_click_branches(
    spark: SparkSession, tables_dir: str, user: str = "Mary"
) -> DataFrame:
    """One user's clicks (exact, case-sensitive match) with their display strings.

    The first branch's sink takes the record columns, the second the ``text``
    column; both see the same rows (see ``eventlens.sinks.fanout``).
    """
    matching = clicks(spark, tables_dir).where(F.col("user") == F.lit(user))
    return matching.select(
        "click_id", "user", "url", "ts_ms",
        event_text(F.col("user"), F.col("url"), F.col("ts_ms")).alias("text"),
    )


def click_arrival_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three description lines per delivered click: arrival time, user and url.

    The arrival time is the processing time at which the job saw the click
    (``current_timestamp``, fixed per query), rendered by Spark's timestamp cast.
    """
    return describe_arrivals(clicks(spark, tables_dir))


def describe_arrivals(df: DataFrame) -> DataFrame:
    lines = F.array(
        F.concat(F.lit("arrival: "), F.current_timestamp().cast("string")),
        F.concat(F.lit("user: "), as_text(F.col("user"))),
        F.concat(F.lit("url: "), as_text(F.col("url"))),
    )
    return df.select("click_id", F.posexplode(lines).alias("seq", "line"))


def click_late_routing(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """One row per distinct click flagged late by the event-time watermark (delay 0)."""
    feed = clicks(spark, tables_dir).select("click_id", "ts_ms")
    routed = route_late(feed, "click_id", "ts_ms", distinct_on=["click_id"], bucket_rows=bucket_rows)
    return routed.select("click_id", "ts_ms", "is_late")


def per_user_running_clicks(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Each user's running click count at every distinct click, in ``click_id`` order."""
    feed = clicks(spark, tables_dir).where(F.col("user").isNotNull()).select("click_id", "user")
    counted = running_aggregates(
        feed, ["click_id"], {"n": ("count", "click_id")}, ["user"],
        distinct_on=["click_id"], bucket_rows=bucket_rows,
    )
    return counted.select("click_id", "user", "n")


def hot_urls(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The three most-clicked urls (verbatim) per sliding one-hour window."""
    parts = parts_of(clicks(spark, tables_dir))
    feed = (
        clicks(spark, tables_dir)
        .where(F.col("url").isNotNull())
        .select("click_id", "url", "ts_ms")
        .repartition(parts, "click_id")
        .distinct()
    )
    ranked = top_in_sliding_windows(feed, F.col("ts_ms"), ["url"], "clicks", ["url"], n, parts)
    return ranked.select("window_start", "window_end", "rank", "url", "clicks")


def last_click_values(df: DataFrame) -> DataFrame:
    """The global keys ``user`` and ``url`` holding the fields of the greatest ``click_id``.

    Output ``key, value, click_id``: the order stamp travels with each value so a
    key-value sink can refuse to overwrite a newer value with an older one.
    """
    last = df.agg(F.max_by(F.struct("user", "url", "click_id"), F.col("click_id")).alias("c"))
    return last.select(
        F.explode(
            F.array(
                F.struct(F.lit("user").alias("key"), F.col("c.user").alias("value"),
                         F.col("c.click_id").alias("click_id")),
                F.struct(F.lit("url").alias("key"), F.col("c.url").alias("value"),
                         F.col("c.click_id").alias("click_id")),
            )
        ).alias("kv")
    ).select("kv.key", "kv.value", "kv.click_id").where(F.col("click_id").isNotNull())


def click_kv_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, value`` rows for the keys ``user`` and ``url`` of the last click."""
    return last_click_values(clicks(spark, tables_dir)).select("key", "value")


def url_writes(df: DataFrame) -> DataFrame:
    """Clicks as writes into the url table: ``user, url, click_id, updated_at`` (no wall time)."""
    return df.where(F.col("user").isNotNull()).select(
        "user", "url", "click_id", F.lit(None).cast("timestamp").alias("updated_at")
    )


def merge_latest_urls(current: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert: per user, the write with the greatest ``click_id`` wins.

    Rows without a ``click_id`` (legacy rows) are older than every other write;
    ties on ``click_id`` go to the later ``updated_at`` (null oldest), then the
    greater url by code point (null lowest). The winning ``click_id`` is stored
    with the row, so merging the same writes again changes nothing.
    """
    both = current.select("user", "url", "click_id", "updated_at").unionByName(writes)
    return latest_by_key(
        both, ["user"], ["click_id", "updated_at", "url"], ["url", "click_id", "updated_at"]
    )


def click_url_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The url table after upserting every click into the existing snapshot."""
    snapshot = read_table(spark, tables_dir, "url_snapshot")
    merged = merge_latest_urls(snapshot, url_writes(clicks(spark, tables_dir)))
    return merged.select("user", "url", "click_id")
