"""Jobs over ``key millis`` text lines (``keyed_time_lines``: ``line_id, line``).

Lines are what an operator types into a socket: a key, a space and an epoch
time in milliseconds. They are parsed with a quarantine for malformed lines,
given the event-time watermark in force on arrival, routed to an on-time or
a late output, and used to set per-key timers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.render import pair_text
from eventlens.operators.parse import (
    KEYED_TIME_COLUMNS,
    parse_keyed_time_lines,
    rejected_rows,
    valid_rows,
)
from eventlens.operators.scan import DEFAULT_BUCKET_ROWS
from eventlens.operators.timers import keyed_timer_notices
from eventlens.operators.watermark import assign_watermark as watermark_column
from eventlens.operators.watermark import route_late
from eventlens.sources.tables import read_table


def parsed_keyed_times(spark: SparkSession, tables_dir: str, fail_fast: bool = False) -> DataFrame:
    """Every line with its parsed key and time and its rejection reason (null when valid)."""
    return parse_keyed_time_lines(read_table(spark, tables_dir, "keyed_time_lines"), fail_fast)


def parse_keyed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, key, ts_ms`` of every valid line, repeated texts included."""
    return valid_rows(parsed_keyed_times(spark, tables_dir), KEYED_TIME_COLUMNS)


def keyed_time_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: ``line_id, line, reason`` of every line that does not parse."""
    return rejected_rows(parsed_keyed_times(spark, tables_dir), "line_id")


def assign_watermark(
    spark: SparkSession, tables_dir: str, delay_ms: int = 0,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Each valid line with ``watermark_ms``, the watermark in force when it arrived."""
    records = parse_keyed_times(spark, tables_dir)
    raw = read_table(spark, tables_dir, "keyed_time_lines", spread=False)
    return watermark_column(records, "line_id", "ts_ms", delay_ms, bucket_rows=bucket_rows,
                            bounds_from=raw)


def keyed_late_routing(
    spark: SparkSession, tables_dir: str, delay_ms: int = 0,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Records flagged on time or late, none dropped, with their ``(key,ts)`` display text."""
    records = parse_keyed_times(spark, tables_dir)
    raw = read_table(spark, tables_dir, "keyed_time_lines", spread=False)
    routed = route_late(records, "line_id", "ts_ms", delay_ms, bucket_rows=bucket_rows,
                        bounds_from=raw)
    return routed.select(
        "line_id", "key", "ts_ms", "is_late", pair_text(F.col("key"), F.col("ts_ms")).alias("text")
    )


def keyed_timers(spark: SparkSession, tables_dir: str, delay_ms: int = 0) -> DataFrame:
    """Three notices per record and one firing per distinct key and due time."""
    records = parse_keyed_times(spark, tables_dir)
    return keyed_timer_notices(records, "key", "ts_ms", "line_id", delay_ms)
