"""Reports on the whole shop, from its behaviour log: traffic, purchase funnel, what is viewed next.

Each report has a function over parsed records (see ``plans.behaviour``) and one
over the table ``behavior_lines``. Users and items compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, running_aggregates
from eventlens.operators.windows import sliding_visitors, top_n
from eventlens.plans.behaviour import filter_page_views, parse_behaviors

VIEW, CART, PURCHASE = "pv", "cart", "buy"


def site_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct visitors in every one-hour window sliding by five minutes."""
    return traffic_of(filter_page_views(spark, tables_dir))


def traffic_of(views: DataFrame) -> DataFrame:
    """``window_start, window_end, views, visitors`` of page views (``user_id``, ``ts``)."""
    timed = views.select(F.unix_millis("ts").alias("ts_ms"), "user_id")
    return sliding_visitors(timed, F.col("ts_ms"), "user_id", count_col="views")


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each item viewed it, then put it in the cart, then bought it."""
    return funnel_of(parse_behaviors(spark, tables_dir))


def funnel_of(records: DataFrame) -> DataFrame:
    """``item_id, viewers, carted, bought`` of parsed records.

    A viewer has carted an item with a cart record at or after their first view of it,
    and bought it with a purchase at or after the first such cart record. Of views the
    first matters and of purchases the last, so one row for a user and item has both
    before the shuffle; of cart records every distinct time is kept until the first view is known.
    """
    def time_of(behavior: str) -> Column:
        return F.when(F.col("behavior") == behavior, F.col("ts"))

    marks = (
        records.where(F.col("behavior").isin(VIEW, CART, PURCHASE))
        .groupBy("item_id", "user_id", time_of(CART).alias("carted_at"))
        .agg(F.min(time_of(VIEW)).alias("viewed_at"), F.max(time_of(PURCHASE)).alias("bought_at"))
    )
    one_user = Window.partitionBy("item_id", "user_id")
    users = (
        marks.withColumn("viewed_at", F.min("viewed_at").over(one_user))
        .where(F.col("viewed_at").isNotNull())
        .groupBy("item_id", "user_id")
        .agg(
            F.min(F.when(F.col("carted_at") >= F.col("viewed_at"), F.col("carted_at"))).alias("carted_at"),
            F.max("bought_at").alias("bought_at"),
        )
    )
    return users.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count("carted_at").alias("carted"),
        F.count_if(F.col("bought_at") >= F.col("carted_at")).alias("bought"),
    )


def next_viewed_items(
    spark: SparkSession, tables_dir: str, n: int = 3, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """The ``n`` items that users most often view directly after each item."""
    return next_viewed_of(filter_page_views(spark, tables_dir), n, bucket_rows)


def next_viewed_of(views: DataFrame, n: int = 3, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``item_id, rank, next_item_id, times`` of page views (``line_no``, ``user_id``, ``item_id``, ``ts``).

    A user's views are taken by time, then line. Repeats of the same item count for
    nothing; ties go to the smaller next item.
    """
    ordered = views.select("user_id", "item_id", F.unix_millis("ts").alias("ts_ms"), "line_no")
    followed = running_aggregates(
        ordered, ["ts_ms", "line_no"], {"next_item_id": ("next", "item_id")}, ["user_id"], bucket_rows=bucket_rows)
    steps = followed.where(F.col("next_item_id") != F.col("item_id")).groupBy("item_id", "next_item_id").agg(
        F.count(F.lit(1)).alias("times"))
    return top_n(steps, ["item_id"], "times", ["next_item_id"], n).select("item_id", "rank", "next_item_id", "times")
