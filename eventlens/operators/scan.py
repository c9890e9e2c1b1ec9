"""Ordered running aggregates that stay parallel on hot keys.

A running value ("the sum so far at every row") is normally a window with a
``ROWS BETWEEN UNBOUNDED PRECEDING`` frame. Partitioned only by the grouping
key, that window sends each key to a single task, and with no key at all it
sends the whole table to one task. At scale one key may hold a third of all
rows, so this module computes running values as a two-level prefix scan:

1. Rows are cut into *buckets*: ranges of the first order column of bounded
   width. The bucket width comes from one small aggregate (min, max, count of
   the order column), so a bucket holds about ``bucket_rows`` rows whatever the
   key distribution.
2. A window partitioned by ``(keys, bucket)`` computes each row's running value
   inside its bucket. This is the only shuffle of the rows.
3. A ``groupBy(keys, bucket)`` (with map-side partial aggregation) gives one
   total per bucket; a window over that small table, partitioned by the keys and
   ordered by bucket, turns it into the carry from all earlier buckets.
4. The carry is joined back on ``(keys, bucket)`` and combined with the local
   value. With no keys the carry table has at most one row per bucket, a
   bound fixed here, so it is broadcast.

Supported aggregate kinds: ``sum``, ``count`` (non-null values), ``min``,
``max``, ``prev`` (the value on the row before, within the key) and ``next``
(the value on the row after). Frames are inclusive by default (the row itself
counts) or exclusive (``exclusive=True``: only earlier rows) for sum, count,
min and max.

Optionally ``distinct_on`` (the record id) marks input whose repeated records
are full copies; they are removed inside the same partitioning, so
de-duplication costs no extra shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 4_000_000
MIN_BUCKET_ROWS = 10_000
MAX_BUCKETS = 100_000
#: Rows of a bucket where there are no keys: a task holds one bucket, or a few.
TASK_ROWS = 500_000

_B = "_scan_bucket"
_K = "_scan_key"


def order_buckets(
    df: DataFrame, order_col: str, bucket_rows: int = DEFAULT_BUCKET_ROWS, use_cores: bool = False
) -> Column:
    """A bucket number per row: ranges of ``order_col`` holding about ``bucket_rows`` rows each.

    With ``use_cores``, rows are cut into at least one bucket per core (each of
    at least ``MIN_BUCKET_ROWS`` rows), so small inputs also run in parallel.
    """
    return order_buckets_counted(df, order_col, bucket_rows, use_cores)[0]


def order_buckets_counted(
    df: DataFrame, order_col: str, bucket_rows: int = DEFAULT_BUCKET_ROWS, use_cores: bool = False
) -> tuple[Column, int]:
    """``order_buckets`` and the number of buckets it cuts the rows into."""
    stats = df.agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(order_col).alias("n")
    ).first()
    if stats is None or stats["n"] == 0 or stats["lo"] is None:
        return F.lit(0).cast("long"), 1
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    buckets = math.ceil(n / max(1, bucket_rows))
    if use_cores:
        cores = df.sparkSession.sparkContext.defaultParallelism
        buckets = max(buckets, min(cores, n // MIN_BUCKET_ROWS))
    buckets = max(1, min(MAX_BUCKETS, buckets))
    width = max(1, (hi - lo) // buckets + 1)
    return F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long"), buckets


def running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    aggs: Mapping[str, tuple[str, str]],
    partition_by: Sequence[str] = (),
    exclusive: bool = False,
    distinct_on: Sequence[str] | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over ``order_by`` within each ``partition_by`` group.

    ``aggs`` maps an output column to ``(kind, input column)``. Order columns
    must be numeric and together identify a row within its group, so that the
    order is total. Rows with a null first order column are not supported.

    ``bounds_from`` may name a cheaper frame holding the same first order column
    (the raw table a parsed frame comes from, say) from which the bucket ranges
    are measured; any superset of the rows' values gives the same results.
    """
    keys = list(partition_by)
    order = list(order_by)
    measured = bounds_from.select(order[0]) if bounds_from is not None else df
    bucket, buckets = order_buckets_counted(
        measured, order[0], bucket_rows if keys else min(bucket_rows, TASK_ROWS), use_cores=True)
    data = df.withColumn(_B, bucket)
    # One non-null struct stands for the key columns: null keys group together
    # (as in a window) and the carry join below is a plain equi-join on exactly
    # the partitioning columns, so it reuses the rows' shuffle.
    if keys:
        data = data.withColumn(_K, F.struct(*[F.col(k) for k in keys]))
    part = ([_K] if keys else []) + [_B]
    # Without keys, a fixed number of tasks would each take more buckets as the input grows.
    data = data.repartition(*([] if keys else [2 * buckets]), *[F.col(c) for c in part])
    if distinct_on:
        # Redeliveries are full copies of a record, so removing exact copies keeps one
        # row per id; unlike keeping the first of each id it is a plain hash aggregate
        # and gives the same rows on every run.
        data = data.distinct()
    rows = data

    w_local = Window.partitionBy(*part).orderBy(*order)
    frame = w_local.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    local: dict[str, Column] = {}
    for name, (kind, col) in aggs.items():
        c = F.col(col)
        if kind == "sum":
            local[name] = F.sum(c).over(frame)
        elif kind == "count":
            local[name] = F.count(c).over(frame)
        elif kind == "min":
            local[name] = F.min(c).over(frame)
        elif kind == "max":
            local[name] = F.max(c).over(frame)
        elif kind == "prev":
            local[name] = F.lag(c).over(w_local)
        elif kind == "next":
            local[name] = F.lead(c).over(w_local)
        else:
            raise ValueError(f"unknown running aggregate kind {kind!r}")
    has_prev = F.lag(F.lit(1)).over(w_local).isNotNull()
    has_next = F.lead(F.lit(1)).over(w_local).isNotNull()
    data = data.select(
        "*",
        *[v.alias(f"_l_{k}") for k, v in local.items()],
        has_prev.alias("_has_prev"),
        has_next.alias("_has_next"),
    )

    # Per-bucket totals, then the carry from earlier (or, for "next", later) buckets.
    order_struct = F.struct(*[F.col(c) for c in order])
    totals: list[Column] = []
    for name, (kind, col) in aggs.items():
        c = F.col(col)
        if kind == "sum":
            totals.append(F.sum(c).alias(f"_t_{name}"))
        elif kind == "count":
            totals.append(F.count(c).alias(f"_t_{name}"))
        elif kind == "min":
            totals.append(F.min(c).alias(f"_t_{name}"))
        elif kind == "max":
            totals.append(F.max(c).alias(f"_t_{name}"))
        elif kind == "prev":
            totals.append(F.max_by(F.struct(c.alias("v")), order_struct).alias(f"_t_{name}"))
        elif kind == "next":
            totals.append(F.min_by(F.struct(c.alias("v")), order_struct).alias(f"_t_{name}"))
    # Grouping by the partitioning columns needs no new shuffle. Touching every
    # column (with a hash aggregate, which needs no sort) keeps this branch's
    # input identical to the window's, so Spark reuses one exchange for both
    # instead of computing the rows twice.
    everything = F.max(F.xxhash64(*[F.col(c) for c in rows.columns])).alias("_all")
    bucket_totals = rows.groupBy(*part).agg(*totals, everything).where(F.col("_all").isNotNull())
    w_b = Window.partitionBy(*part[:-1]).orderBy(_B)
    earlier = w_b.rowsBetween(Window.unboundedPreceding, -1)
    carries: list[Column] = []
    for name, (kind, _col) in aggs.items():
        t = F.col(f"_t_{name}")
        if kind in ("sum", "count"):
            carries.append(F.sum(t).over(earlier).alias(f"_c_{name}"))
        elif kind == "min":
            carries.append(F.min(t).over(earlier).alias(f"_c_{name}"))
        elif kind == "max":
            carries.append(F.max(t).over(earlier).alias(f"_c_{name}"))
        elif kind == "prev":
            carries.append(F.lag(t).over(w_b).alias(f"_c_{name}"))
        elif kind == "next":
            carries.append(F.lead(t).over(w_b).alias(f"_c_{name}"))
    carry = bucket_totals.select(*part, *carries)
    if not keys:
        carry = F.broadcast(carry)
    joined = data.join(carry, on=part, how="left")

    out: dict[str, Column] = {}
    for name, (kind, _col) in aggs.items():
        lo, ca = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            out[name] = F.when(ca.isNull(), lo).when(lo.isNull(), ca).otherwise(ca + lo)
        elif kind == "count":
            out[name] = F.coalesce(ca, F.lit(0)) + F.coalesce(lo, F.lit(0))
        elif kind == "min":
            out[name] = F.least(ca, lo)
        elif kind == "max":
            out[name] = F.greatest(ca, lo)
        elif kind == "prev":
            out[name] = F.when(F.col("_has_prev"), lo).otherwise(ca.getField("v"))
        elif kind == "next":
            out[name] = F.when(F.col("_has_next"), lo).otherwise(ca.getField("v"))
    base_cols = [c for c in df.columns if c not in out]
    return joined.select(*[F.col(c) for c in base_cols], *[v.alias(k) for k, v in out.items()])
