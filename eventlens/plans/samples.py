"""Running statistics and timer averages over integer samples.

``int_samples`` holds ``sample_id, channel, value, ts_ms``. A sample is a row
with a non-null value, one per distinct ``sample_id`` (redeliveries are full
copies); out-of-range values count as given. Sums are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.render import pair_text
from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, running_aggregates
from eventlens.operators.timers import timer_totals
from eventlens.sources.tables import read_table

TIMER_DELAY_MS = 10_000

_STATS = {
    "n": ("count", "value"),
    "total": ("sum", "value"),
    "min_value": ("min", "value"),
    "max_value": ("max", "value"),
}


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with a value, as ``sample_id, channel, value (bigint), ts_ms``; copies not yet removed."""
    return (
        read_table(spark, tables_dir, "int_samples")
        .where(F.col("value").isNotNull())
        .select("sample_id", "channel", F.col("value").cast("bigint").alias("value"), "ts_ms")
    )


def sample_running_totals(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Global running sum and count at every sample, in ``sample_id`` (arrival) order."""
    scanned = running_aggregates(
        samples(spark, tables_dir).select("sample_id", "value"),
        ["sample_id"],
        {"total": ("sum", "value"), "n": ("count", "value")},
        distinct_on=["sample_id"],
        bucket_rows=bucket_rows,
    )
    return scanned.select("sample_id", "total", "n")


def sample_running_totals_lines(totals: DataFrame) -> DataFrame:
    """Running totals rendered as ``(total,n)`` text lines."""
    return totals.select("sample_id", pair_text(F.col("total"), F.col("n")).alias("text"))


def running_stats(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Global running count, sum, average, minimum and maximum at every sample."""
    scanned = running_aggregates(
        samples(spark, tables_dir).select("sample_id", "value"),
        ["sample_id"], _STATS, distinct_on=["sample_id"], bucket_rows=bucket_rows,
    )
    return scanned.select(
        "sample_id", "n", "total",
        (F.col("total") / F.col("n")).alias("avg"),
        F.col("min_value").cast("int").alias("min_value"),
        F.col("max_value").cast("int").alias("max_value"),
    )


def channel_running_totals(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Running sum and count per channel at every sample, in ``sample_id`` order."""
    scanned = running_aggregates(
        samples(spark, tables_dir).select("sample_id", "channel", "value"),
        ["sample_id"],
        {"total": ("sum", "value"), "n": ("count", "value")},
        ["channel"],
        distinct_on=["sample_id"],
        bucket_rows=bucket_rows,
    )
    return scanned.select("sample_id", "channel", "total", "n")


def channel_running_stats(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Running count, average, minimum and maximum per channel at every sample."""
    scanned = running_aggregates(
        samples(spark, tables_dir).select("sample_id", "channel", "value"),
        ["sample_id"], _STATS, ["channel"], distinct_on=["sample_id"], bucket_rows=bucket_rows,
    )
    return scanned.select(
        "sample_id", "channel", "n",
        (F.col("total") / F.col("n")).alias("avg"),
        F.col("min_value").cast("int").alias("min_value"),
        F.col("max_value").cast("int").alias("max_value"),
    )


def channel_timer_average(
    spark: SparkSession, tables_dir: str, delay_ms: int = TIMER_DELAY_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Per channel, the cumulative average emitted by a timer ``delay_ms`` after the
    first sample since the last firing (totals are never reset)."""
    fired = timer_totals(
        samples(spark, tables_dir), ["channel"], "ts_ms", "sample_id", "value", delay_ms,
        distinct_on=["sample_id"], bucket_rows=bucket_rows,
    )
    return fired.select(
        "channel", "due_ms", "total", "n", (F.col("total") / F.col("n")).alias("avg")
    )


def timer_average_lines(averages: DataFrame) -> DataFrame:
    """Timer averages rendered as text lines (the average's decimal text)."""
    return averages.select("channel", "due_ms", F.col("avg").cast("string").alias("text"))


def _sum_count_max(acc: tuple, value: tuple) -> tuple:
    return (acc[0] + value[0], acc[1] + value[1], max(acc[2], value[2]))


def channel_rolling_fold(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """A caller-supplied Python fold per channel, emitted after every sample.

    The fold here keeps ``(total, n, max)``; any associative two-argument
    function works the same way through ``operators.keyed.keyed_reduce``.
    """
    from eventlens.operators.keyed import keyed_reduce

    base = (
        samples(spark, tables_dir)
        .distinct()
        .select("sample_id", "channel", F.col("value").alias("total"),
                F.lit(1).cast("bigint").alias("n"), F.col("value").alias("max_value"))
    )
    folded = keyed_reduce(
        base, ["channel"], ["sample_id"], ["total", "n", "max_value"], _sum_count_max,
        bucket_rows=bucket_rows, associative=True,
    )
    return folded.select(
        "sample_id", "channel", F.col("total_acc").alias("total"), F.col("n_acc").alias("n"),
        F.col("max_value_acc").alias("max_value"),
    )
