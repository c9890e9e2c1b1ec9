"""Latest-value tables: one row per key holding the newest record.

"Newest" is decided by an explicit order column (an arrival id or an event
time), never by processing order, so recomputing or replaying records leaves
the table unchanged and an older record never replaces a newer one.

``max_by`` is an ordinary aggregate with map-side partial aggregation: a hot
key costs one partial value per map task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(*cols: Column | str, nulls_first: bool = True) -> Column:
    """A struct that orders by ``cols`` in turn with nulls lowest, usable with ``max_by``."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col.isNotNull().alias(f"p{i}") if nulls_first else col.isNull().alias(f"p{i}"))
        parts.append(col.alias(f"v{i}"))
    return F.struct(*parts)


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each key, the ``value_cols`` of the row with the greatest ``order``."""
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), order_key(*order)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
