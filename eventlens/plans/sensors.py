"""Jobs over temperature readings (``sensor_readings``).

A reading is usable when it has a sensor, a time and a temperature that is
neither null nor NaN; glitch values such as 85.0 count as given. One reading
is kept per ``reading_id`` (redeliveries are full copies). A sensor's readings
are ordered by ``(ts_ms, reading_id)``. Sensor ids compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.render import sensor_text
from eventlens.operators.latest import latest_by_key
from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, running_aggregates
from eventlens.operators.timers import above_baseline_alerts, rising_alerts, timer_totals
from eventlens.operators.watermark import route_late
from eventlens.sources.tables import read_table

ALERT_MS = 1_000
TIMER_DELAY_MS = 10_000

# Temperatures are summed as exact decimals, so averages do not depend on the
# order in which partial sums are combined; the total is divided once, in double.
EXACT_SUM = "decimal(38,10)"


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def usable(df: DataFrame) -> DataFrame:
    """Readings with sensor, time and a real temperature; copies not yet removed."""
    return df.where(
        F.col("sensor_id").isNotNull()
        & F.col("ts_ms").isNotNull()
        & F.col("temperature").isNotNull()
        & ~F.isnan("temperature")
    )


def render_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered reading as ``SensorReading{sensorId='S', temperature=V}``."""
    return readings(spark, tables_dir).select(
        "reading_id", sensor_text(F.col("sensor_id"), F.col("temperature")).alias("text")
    )


def sensor_running_stats(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Per-sensor running count, average, minimum and maximum at every reading."""
    scanned = running_aggregates(
        usable(readings(spark, tables_dir)).withColumn(
            "_temp", F.col("temperature").cast(EXACT_SUM)),
        ["ts_ms", "reading_id"],
        {
            "n": ("count", "temperature"),
            "_sum": ("sum", "_temp"),
            "min_temp": ("min", "temperature"),
            "max_temp": ("max", "temperature"),
        },
        ["sensor_id"],
        distinct_on=["reading_id"],
        bucket_rows=bucket_rows,
    )
    return scanned.select(
        "reading_id", "sensor_id", "n",
        (F.col("_sum").cast("double") / F.col("n")).alias("avg_temp"), "min_temp", "max_temp",
    )


def sensor_late_routing(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Readings with a time, flagged late by a global watermark in ``reading_id`` order."""
    timed = readings(spark, tables_dir).where(F.col("ts_ms").isNotNull()).select(
        "reading_id", "ts_ms"
    )
    routed = route_late(
        timed, "reading_id", "ts_ms", distinct_on=["reading_id"], bucket_rows=bucket_rows
    )
    return routed.select("reading_id", "ts_ms", "is_late")


def sensor_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's latest usable reading by ``(ts_ms, reading_id)``."""
    latest = latest_by_key(
        usable(readings(spark, tables_dir)),
        ["sensor_id"],
        ["ts_ms", "reading_id"],
        ["reading_id", "ts_ms", "temperature"],
    )
    return latest.select("sensor_id", "reading_id", "ts_ms", "temperature")


def sensor_rising_alerts(
    spark: SparkSession, tables_dir: str, duration_ms: int = ALERT_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Alerts when a sensor's temperature has risen and not dropped for ``duration_ms``."""
    return rising_alerts(
        usable(readings(spark, tables_dir)), ["sensor_id"], "ts_ms", "reading_id",
        "temperature", duration_ms, distinct_on=["reading_id"], bucket_rows=bucket_rows,
    )


def sensor_above_baseline_alerts(
    spark: SparkSession, tables_dir: str, duration_ms: int = ALERT_MS
) -> DataFrame:
    """An alert ``duration_ms`` after every reading above the sensor's first reading."""
    good = usable(readings(spark, tables_dir)).distinct()
    return above_baseline_alerts(
        good, ["sensor_id"], "ts_ms", "reading_id", "temperature", duration_ms
    )


def sensor_timer_average(
    spark: SparkSession, tables_dir: str, delay_ms: int = TIMER_DELAY_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Per sensor, the cumulative average temperature emitted by a re-arming timer."""
    good = usable(readings(spark, tables_dir)).withColumn(
        "_temp", F.col("temperature").cast(EXACT_SUM))
    fired = timer_totals(
        good, ["sensor_id"], "ts_ms", "reading_id", "_temp", delay_ms,
        distinct_on=["reading_id"], bucket_rows=bucket_rows,
    )
    return fired.select(
        "sensor_id", "due_ms", "n", (F.col("total").cast("double") / F.col("n")).alias("avg_temp")
    )


def rising_alerts_by_processor(
    spark: SparkSession, tables_dir: str, duration_ms: int = ALERT_MS
) -> DataFrame:
    """The rising-temperature alert run as caller logic with per-key state and a timer.

    This drives the same processor object that the streaming job uses through
    ``operators.keyed.keyed_process`` over the table, so batch and stream share
    one definition of the rule.
    """
    from eventlens.operators.keyed import keyed_process
    from eventlens.streaming.stateful import RisingAlert

    good = usable(readings(spark, tables_dir)).distinct()
    processor = RisingAlert("ts_ms", "temperature", "sensor_id", duration_ms)
    return keyed_process(good, ["sensor_id"], ["ts_ms", "reading_id"], processor)
