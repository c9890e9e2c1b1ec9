"""Event-time watermarks over tables, and routing of late rows.

The watermark in force when a row arrives is the largest event time among
rows that arrived before it, minus the allowed delay, minus 1 ms; the first
row has none. A row is late when its time is strictly below that watermark,
so a row 1 ms behind the maximum is on time and one 2 ms behind is late.
Late rows are kept and flagged, never dropped; sinks split them into a main
and a side output.

Over a table this is an exclusive running maximum in arrival order, computed
with the bucketed prefix scan so that the global order never funnels the
whole table through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, running_aggregates


def assign_watermark(
    df: DataFrame,
    arrival_col: str,
    time_col: str,
    delay_ms: int = 0,
    out_col: str = "watermark_ms",
    distinct_on: Sequence[str] | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: the watermark (ms) in force when each row arrives, null for the first."""
    marked = running_aggregates(
        df,
        [arrival_col],
        {"_prev_max": ("max", time_col)},
        exclusive=True,
        distinct_on=distinct_on,
        bucket_rows=bucket_rows,
        bounds_from=bounds_from,
    )
    return marked.withColumn(
        out_col, F.col("_prev_max") - F.lit(delay_ms) - F.lit(1)
    ).drop("_prev_max")


def route_late(
    df: DataFrame,
    arrival_col: str,
    time_col: str,
    delay_ms: int = 0,
    distinct_on: Sequence[str] | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``watermark_ms`` and ``is_late`` (``time < watermark``; the first row is on time)."""
    marked = assign_watermark(
        df, arrival_col, time_col, delay_ms, "watermark_ms", distinct_on, bucket_rows, bounds_from
    )
    return marked.withColumn(
        "is_late", F.coalesce(F.col(time_col) < F.col("watermark_ms"), F.lit(False))
    )


def on_time(routed: DataFrame) -> DataFrame:
    """Main output of a routed frame: rows that are not late."""
    return routed.where(~F.col("is_late"))


def late(routed: DataFrame) -> DataFrame:
    """Side output of a routed frame: late rows."""
    return routed.where(F.col("is_late"))
