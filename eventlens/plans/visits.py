"""Visits to the shop, from its click feed: when a user came, and what their searches led to.

A visit is a run of a user's clicks, by time and then click id, with less than
half an hour between neighbours. Clicks without a user belong to no visit, and
redeliveries (full copies of a click) count once. Users compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, running_aggregates
from eventlens.plans.clicks import clicks

VISIT_GAP_MS = 1_800_000


def _users_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks(spark, tables_dir).where(F.col("user").isNotNull()).distinct()


def _apart(later: Column, earlier: Column, gap_ms: int) -> Column:
    """Whether two times are at least ``gap_ms`` apart; as decimals, so that extreme times do not overflow."""
    return later.cast("decimal(20,0)") - earlier.cast("decimal(20,0)") >= F.lit(gap_ms)


def click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits with their first and last page."""
    return visits_of(_users_clicks(spark, tables_dir))


def visits_of(feed: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """``user, start_ms, end_ms, clicks, entry_url, exit_url`` of distinct clicks.

    Clicks in one slice of ``gap_ms`` are always of one visit, so each user's slices
    are aggregated first, on the map side too. Only then are a user's slices walked in
    order, and joined where less than the gap lies between them. A walk has one row for
    each slice of the feed's time at most, however many clicks the user has.
    """
    remainder = F.pmod(F.col("ts_ms"), F.lit(gap_ms))
    # Whole slices from the start of the epoch; div rounds towards zero, and the remainder tells which way that was.
    number = F.expr(f"ts_ms div {gap_ms}") - F.when((F.col("ts_ms") < 0) & (remainder != 0), 1).otherwise(0)
    place = F.struct("ts_ms", "click_id")
    page = F.struct("url")  # a null url is a page too
    slices = feed.groupBy("user", number.alias("slice")).agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("clicks"),
        F.min_by(page, place).alias("entry"), F.max_by(page, place).alias("exit"))
    in_order = Window.partitionBy("user").orderBy("slice")
    before = F.lag("end_ms").over(in_order)
    starts = slices.withColumn("is_start", F.coalesce(_apart(F.col("start_ms"), before, gap_ms), F.lit(True)).cast("int"))
    numbered = starts.withColumn("visit", F.sum("is_start").over(in_order))
    return numbered.groupBy("user", "visit").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("clicks").alias("clicks"),
        F.min_by("entry", "slice").alias("entry"), F.max_by("exit", "slice").alias("exit"),
    ).select("user", "start_ms", "end_ms", "clicks", F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"))


def search_outcomes(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """What visitors search for, and how often the very next click opens a product page."""
    return searches_of(_users_clicks(spark, tables_dir), bucket_rows=bucket_rows)


def searches_of(feed: DataFrame, gap_ms: int = VISIT_GAP_MS, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``phrase, searches, opened`` of distinct clicks.

    Urls are compared in lower case and without one trailing slash. A search is a click
    on ``/search`` with a parameter ``q``, whose value, with blanks for plus signs, is
    the phrase. It is opened if the user's next click is in the same visit and on ``/product``.
    """
    page = feed.select("user", "ts_ms", "click_id", F.regexp_replace(F.lower("url"), r"/\z", "").alias("page"))
    path = F.substring_index("page", "?", 1)
    query = F.when(F.instr("page", "?") > 0, F.expr("substring(page, instr(page, '?') + 1)"))
    term = F.get(F.filter(F.split(query, "&"), lambda part: part.startswith("q=")), 0)
    described = page.select(
        "user", "ts_ms", "click_id",
        F.when(path == "/search", F.translate(F.substr(term, F.lit(3)), "+", " ")).alias("phrase"),
        F.struct("ts_ms", F.coalesce(path == "/product", F.lit(False)).alias("is_product")).alias("step"))
    followed = running_aggregates(
        described, ["ts_ms", "click_id"], {"after": ("next", "step")}, ["user"], bucket_rows=bucket_rows)
    opened = F.col("after.is_product") & ~_apart(F.col("after.ts_ms"), F.col("ts_ms"), gap_ms)
    return followed.where(F.col("phrase").isNotNull()).groupBy("phrase").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(opened).alias("opened"))
