"""Display strings for records and times.

Operators return typed columns; rendering is a separate, optional step. All
renderers are built-in expressions (no Python UDF), and none depends on the
session time zone: times are rendered in UTC from epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_text(col: Column) -> Column:
    """Text of a value, with null written as the word ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def utc_text(ts: Column, fraction: str = "trimmed") -> Column:
    """Render a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss`` plus a fraction.

    ``fraction='trimmed'`` appends ``.SSS`` with one or two final zeros removed
    (``.000`` becomes ``.0``, ``.500`` becomes ``.5``); ``fraction='micros'``
    appends the full fraction of a second with trailing zeros removed but at
    least one digit kept; ``fraction='none'`` appends nothing.
    """
    us = F.unix_micros(ts)
    # Whole-number arithmetic that stays in range for the earliest and latest timestamps.
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    whole = F.call_function("div", us, F.lit(MICROS_PER_DAY))
    days = whole - F.when((us < 0) & (of_day != 0), 1).otherwise(0)
    secs = F.floor(of_day / F.lit(1_000_000))
    date = F.date_from_unix_date(days.cast("int")).cast("string")
    clock = F.format_string(
        "%s %02d:%02d:%02d",
        date,
        F.floor(secs / 3600).cast("int"),
        F.floor((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )
    micros = (of_day % F.lit(1_000_000)).cast("int")
    if fraction == "none":
        return clock
    if fraction == "trimmed":
        frac = F.regexp_replace(
            F.format_string("%03d", F.floor(micros / 1000).cast("int")), "0{1,2}$", ""
        )
    else:
        frac = F.regexp_replace(F.format_string("%06d", micros), "0+$", "")
        frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.concat(clock, F.lit("."), frac)


def java_double_text(x: Column) -> Column:
    """A double as the shortest decimal that reads back as it, with at least one fraction digit.

    ``18.4`` stays ``18.4``, ``85`` becomes ``85.0``, NaN gives ``NaN`` and null
    gives ``null``. Spark's own double-to-text cast already writes the shortest
    round-trip digits; it switches to scientific notation outside
    [1e-3, 1e7), which is kept as is.
    """
    s = x.cast("string")
    plain = s.rlike(r"^-?[0-9]+$")
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(plain, F.concat(s, F.lit(".0")))
        .otherwise(s)
    )


def event_text(user: Column, url: Column, ts_ms: Column) -> Column:
    """``Event{user='U', url='X', timestamp=T}`` with fields verbatim and null as ``null``."""
    return F.format_string(
        "Event{user='%s', url='%s', timestamp=%s}", as_text(user), as_text(url), as_text(ts_ms)
    )


def behavior_text(
    user_id: Column, item_id: Column, category_id: Column, behavior: Column, ts: Column
) -> Column:
    """``UserBehavior{userID='U', itemId='I', categoryId='C', behavior='B', timeStamp=T}``."""
    return F.format_string(
        "UserBehavior{userID='%s', itemId='%s', categoryId='%s', behavior='%s', timeStamp=%s}",
        as_text(user_id),
        as_text(item_id),
        as_text(category_id),
        as_text(behavior),
        utc_text(ts, fraction="micros"),
    )


def sensor_text(sensor_id: Column, temperature: Column) -> Column:
    """``SensorReading{sensorId='S', temperature=V}``."""
    return F.format_string(
        "SensorReading{sensorId='%s', temperature=%s}",
        as_text(sensor_id),
        java_double_text(temperature),
    )


def pair_text(left: Column, right: Column) -> Column:
    """``(a,b)``: a pair written without escaping."""
    return F.concat(F.lit("("), as_text(left), F.lit(","), as_text(right), F.lit(")"))


def labelled(text: Column, label: str | None) -> Column:
    """Prefix ``label> `` to a text line when a label is given."""
    if label is None:
        return text
    return F.concat(F.lit(f"{label}> "), text)
