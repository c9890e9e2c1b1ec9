"""Column expressions for splitting and checking text fields.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen and work unchanged on batch and streaming DataFrames.

The splitting rules follow Java's ``String.split``: every separator splits,
leading and inner empty fields are kept and empty fields at the end are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "

# An optional sign followed by ASCII digits only, anchored at the very start
# and end of the text (``\z``, so a final line break does not slip through).
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def field_count(fields: Column) -> Column:
    """Number of fields of a full split once empty fields at the end are dropped."""
    last = F.array_position(F.reverse(F.transform(fields, lambda x: x != F.lit(""))), True)
    return F.when(last == 0, F.lit(0)).otherwise(F.size(fields) - last + 1)


def has_fields(fields: Column, n: int) -> Column:
    """True when a full split keeps at least ``n`` fields after dropping empty ones at the end.

    Equivalent to ``field_count(fields) >= n`` but usually decided by one element.
    """
    return (F.coalesce(F.get(fields, n - 1), F.lit("")) != F.lit("")) | F.exists(
        F.slice(fields, n + 1, F.greatest(F.size(fields) - n, F.lit(1))),
        lambda x: x != F.lit(""),
    )


def space_words(line: Column) -> Column:
    """Words of a line split at single U+0020 spaces, as the word-count jobs do.

    A non-empty line made only of spaces gives no words. Otherwise trailing
    spaces are removed and the rest is split at every space, so consecutive or
    leading spaces give empty words and the empty line gives one empty word.
    Tabs and other white space stay inside words.
    """
    trimmed = F.rtrim(line)
    return F.when(
        (F.length(line) > 0) & (F.length(trimmed) == 0),
        F.array().cast("array<string>"),
    ).otherwise(F.split(trimmed, SPACE, -1))


def is_signed_long(text: Column) -> Column:
    """True when ``text`` is an optional sign and ASCII digits fitting a signed 64-bit integer."""
    return F.coalesce(text.rlike(SIGNED_DIGITS) & to_long(text).isNotNull(), F.lit(False))


def to_long(text: Column) -> Column:
    """``text`` as a 64-bit integer, or null when it does not fit or is not a number."""
    return text.try_cast("bigint")
