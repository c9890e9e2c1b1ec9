"""Parsers for raw text logs, with a quarantine for malformed lines.

Each parser adds typed columns plus a ``reason`` column that is null for a
valid line and names the first failed check otherwise. ``valid_rows`` and
``rejected_rows`` split that into the record table and the quarantine table;
every input line lands in exactly one of them. With ``fail_fast=True`` the
first invalid line stops the job instead, for pipelines that must not run on
bad input.

Parsing is pure column arithmetic: it runs in whole-stage codegen, needs no
shuffle, and works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import SIGNED_DIGITS, has_fields, to_long

# Largest magnitude of epoch seconds whose microsecond value fits a signed 64-bit integer.
MAX_EPOCH_SECONDS = 9_223_372_036_854

BEHAVIOR_COLUMNS = ["line_no", "user_id", "item_id", "category_id", "behavior", "ts"]
KEYED_TIME_COLUMNS = ["line_id", "key", "ts_ms"]


def _fail_if(df: DataFrame, id_col: str, fail_fast: bool, what: str) -> DataFrame:
    if not fail_fast:
        return df
    message = F.concat(
        F.lit(f"malformed {what} at {id_col} "), F.col(id_col).cast("string"),
        F.lit(": "), F.col("reason"),
    )
    return df.withColumn(
        "reason", F.when(F.col("reason").isNull(), F.col("reason")).otherwise(F.raise_error(message))
    )


def _split_once(separator: str) -> Column:
    """The fields of ``line``. Filters cannot move below ``explode``, so no copy of the split goes with them."""
    return F.explode(F.array(F.split(F.col("line"), separator, -1)))


def parse_behavior_lines(lines: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Parse ``user_id,item_id,category_id,behavior,seconds`` lines.

    Input columns ``line_no`` and ``line``. The line is split at every comma and
    empty fields at the end are dropped. It is valid when at least five fields
    remain and the fifth is an optional sign and ASCII digits whose value, as
    epoch seconds, fits a microsecond timestamp. Fields are kept verbatim (no
    trimming, case change or quote handling); further fields are ignored.

    Output: ``line_no, line, user_id, item_id, category_id, behavior, ts, reason``
    where ``reason`` is null, ``'fields'`` or ``'time'``.
    """
    fields = _split_once(",")
    secs_text = F.get(F.col("_f"), 4)
    secs = to_long(secs_text)
    time_ok = (
        secs_text.rlike(SIGNED_DIGITS)
        & secs.isNotNull()
        # A range test, not abs(): the smallest 64-bit value has no absolute value.
        & secs.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    )
    out = (
        lines.withColumn("_f", fields)
        .withColumn(
            "reason",
            F.when(~has_fields(F.col("_f"), 5), F.lit("fields"))
            .when(F.coalesce(time_ok, F.lit(False)), F.lit(None).cast("string"))
            .otherwise(F.lit("time")),
        )
        .select(
            "line_no",
            "line",
            F.get("_f", 0).alias("user_id"),
            F.get("_f", 1).alias("item_id"),
            F.get("_f", 2).alias("category_id"),
            F.get("_f", 3).alias("behavior"),
            F.when(F.col("reason").isNull(), F.timestamp_seconds(secs)).alias("ts"),
            "reason",
        )
    )
    return _fail_if(out, "line_no", fail_fast, "behaviour line")


def parse_keyed_time_lines(lines: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Parse ``key millis`` lines.

    Input columns ``line_id`` and ``line``. The line is split at every single
    space (a tab is not a separator) and empty fields at the end are dropped,
    while leading and inner empty fields stay. Valid when at least two fields
    remain and the second is an optional sign and ASCII digits fitting a signed
    64-bit integer, taken as unscaled milliseconds. Further fields are ignored.

    Output: ``line_id, line, key, ts_ms, reason``.
    """
    fields = _split_once(" ")
    ms_text = F.get(F.col("_f"), 1)
    ms = to_long(ms_text)
    time_ok = ms_text.rlike(SIGNED_DIGITS) & ms.isNotNull()
    out = (
        lines.withColumn("_f", fields)
        .withColumn(
            "reason",
            F.when(~has_fields(F.col("_f"), 2), F.lit("fields"))
            .when(F.coalesce(time_ok, F.lit(False)), F.lit(None).cast("string"))
            .otherwise(F.lit("time")),
        )
        .select(
            "line_id",
            "line",
            F.get("_f", 0).alias("key"),
            F.when(F.col("reason").isNull(), ms).alias("ts_ms"),
            "reason",
        )
    )
    return _fail_if(out, "line_id", fail_fast, "key-time line")


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The records of a parsed log: rows whose ``reason`` is null."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected_rows(parsed: DataFrame, id_col: str) -> DataFrame:
    """The quarantine of a parsed log: ``id_col, line, reason`` of every invalid line."""
    return parsed.where(F.col("reason").isNotNull()).select(id_col, "line", "reason")


def is_behavior(behavior: str = "pv") -> Column:
    """Predicate for page views: ``behavior`` equal to ``'pv'`` exactly (case-sensitive, untrimmed)."""
    return F.col("behavior") == F.lit(behavior)
