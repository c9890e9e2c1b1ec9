"""Sliding event-time windows and per-window top-N.

Windows are ``size`` long and start every ``slide`` at multiples of ``slide``
since the epoch; they are half-open, so an event at ``t`` lies in the
``size / slide`` windows with ``start <= t < start + size``.

Counting uses *panes*: the ``slide``-long slices that windows are made of.
Events are first counted per ``(pane, key)``. In the order of time, a pane's count
joins a key's total with the first window that holds the pane and leaves it after the
last one, so the totals of all windows are running sums over the key's panes. Only
finished totals are expanded to windows, and no task holds a counter for each window.

Where the number of parts is given (see ``sources.tables.parts_of``), each task
holds the rows of one part, so that its memory does not grow with the input.

Ranking uses ``row_number`` filtered to ``rank <= n``. Windows hold very many keys, so
rows that cannot be among the first ``n`` are left out before any are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
FIVE_MINUTES_MS = 300_000
#: The latest and, negated, the earliest millisecond that a timestamp can hold.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000
#: How many groups a pane's rows are dealt into by their seconds.
SECONDS = 16


def _panes(size_ms: int, slide_ms: int) -> int:
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    return size_ms // slide_ms


def pane_counts(
    df: DataFrame, time_ms: Column, keys: Sequence[str], slide_ms: int, name: str = "n"
) -> DataFrame:
    """Count rows per ``(pane, keys)``: ``pane`` is ``floor(time_ms / slide_ms)``."""
    return (
        df.select(F.floor(time_ms / F.lit(slide_ms)).cast("long").alias("pane"), *keys)
        .groupBy("pane", *keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def split_pane_counts(
    df: DataFrame, time_ms: Column, keys: Sequence[str], slide_ms: int, parts: int, name: str = "n"
) -> DataFrame:
    """``pane_counts`` in ``parts`` tasks, with up to ``SECONDS`` rows for a pane and key, which add up to its count.

    Rows are dealt by their second as well, so that a hot key's rows do not meet in one task.
    """
    second = F.pmod(F.floor(time_ms / F.lit(1000)).cast("long"), F.lit(SECONDS)).alias("_second")
    by = ["pane", *keys, "_second"]
    timed = df.select(F.floor(time_ms / F.lit(slide_ms)).cast("long").alias("pane"), *keys, second)
    return timed.repartition(parts, *by).groupBy(*by).agg(F.count(F.lit(1)).alias(name)).drop("_second")


def panes_to_windows(
    panes: DataFrame,
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int,
    count_col: str = "n",
    first_pane_col: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Sum pane counts into the sliding windows that contain each pane. Several rows for a pane add up.

    A pane ``p`` belongs to the windows whose first pane is ``p - k + 1 .. p``
    with ``k = size / slide``. When ``first_pane_col`` is given, only windows
    whose first pane is at least that value are counted (used to leave out
    windows already closed when an event arrived). Windows whose bounds lie
    beyond the range of timestamps are left out.
    """
    k = _panes(size_ms, slide_ms)
    lowest = F.col("pane") - F.lit(k - 1)
    if first_pane_col is not None:
        lowest = F.greatest(lowest, F.col(first_pane_col))
        panes = panes.where(F.col(first_pane_col) <= F.col("pane"))
    by = [parts, *keys] if parts else list(keys)
    changes = (panes.repartition(*by) if by else panes).select(*keys, F.explode(F.array(
        F.struct(lowest.alias("at"), F.col(count_col).alias("by")),
        F.struct((F.col("pane") + 1).alias("at"), (-F.col(count_col)).alias("by")))).alias("_change"))
    order = Window.partitionBy(*keys).orderBy("_change.at")
    # The last of several changes at one place has the total of them all; the others end where they start.
    spans = changes.select(
        *keys, F.col("_change.at").alias("_from"), F.lead("_change.at").over(order).alias("_to"),
        F.sum("_change.by").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(count_col),
    ).where((F.col("_to") > F.col("_from")) & (F.col(count_col) > 0))
    windows = spans.select(F.explode(F.sequence(F.col("_from"), F.col("_to") - 1)).alias("_first"), *keys, count_col)
    return _with_bounds(windows, "_first", size_ms, slide_ms).select("window_start", "window_end", *keys, count_col)


def sliding_counts(
    df: DataFrame,
    time_ms: Column,
    keys: Sequence[str],
    size_ms: int = HOUR_MS,
    slide_ms: int = FIVE_MINUTES_MS,
    count_col: str = "n",
    parts: int | None = None,
) -> DataFrame:
    """Rows per sliding window and key: ``window_start, window_end, keys..., count_col``.

    Windows without rows produce nothing.
    """
    panes = (split_pane_counts(df, time_ms, keys, slide_ms, parts, count_col) if parts
             else pane_counts(df, time_ms, keys, slide_ms, count_col))
    return panes_to_windows(panes, keys, size_ms, slide_ms, count_col, parts=parts)


def sliding_visitors(
    df: DataFrame, time_ms: Column, who: str, size_ms: int = HOUR_MS, slide_ms: int = FIVE_MINUTES_MS,
    count_col: str = "n", distinct_col: str = "visitors",
) -> DataFrame:
    """Rows and distinct values of ``who`` in every sliding window, exactly.

    Someone seen in pane ``p`` is in the windows whose first pane is ``p - k + 1 .. p``.
    Those up to their previous pane have counted them already, so only the others are
    new. How many rows and newcomers share a pane and its first new window is then a
    table of at most ``k`` rows a pane, and only that is expanded to windows. The walk
    over someone's panes holds one row for each pane that has them, however many
    rows they have.

    Output: ``window_start, window_end, count_col, distinct_col``. ``who`` must not be null.
    """
    k = _panes(size_ms, slide_ms)
    seen = pane_counts(df, time_ms, [who], slide_ms, "_rows")
    previous = F.lag("pane").over(Window.partitionBy(who).orderBy("pane"))
    spans = (
        seen.withColumn("_new_from", F.greatest(F.col("pane") - F.lit(k - 1), previous + 1))
        .groupBy("pane", "_new_from")
        .agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_newcomers"))
    )
    first_pane = F.explode(F.sequence(F.col("pane") - F.lit(k - 1), F.col("pane")))
    windows = spans.withColumn("_first", first_pane).groupBy("_first").agg(
        F.sum("_rows").alias(count_col),
        F.sum(F.when(F.col("_first") >= F.col("_new_from"), F.col("_newcomers")).otherwise(F.lit(0))).alias(distinct_col),
    )
    return _with_bounds(windows, "_first", size_ms, slide_ms).select("window_start", "window_end", count_col, distinct_col)


def _with_bounds(windows: DataFrame, first_pane: str, size_ms: int, slide_ms: int) -> DataFrame:
    """``windows`` with the bounds of each, without those that a timestamp cannot hold."""
    lowest, highest = -(MAX_TIMESTAMP_MS // slide_ms), (MAX_TIMESTAMP_MS - size_ms) // slide_ms
    start = F.col(first_pane) * F.lit(slide_ms)
    return windows.where(F.col(first_pane).between(lowest, highest)).select(
        "*", F.timestamp_millis(start).alias("window_start"), F.timestamp_millis(start + F.lit(size_ms)).alias("window_end"))


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_cols: Sequence[str],
    n: int = 3,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``n`` rows with the largest ``value_col`` in each group, ranked from 1.

    Ties go to the smaller ``tie_cols`` (strings compare by code point, which is
    Spark's binary string order).
    """
    w = Window.partitionBy(*group_cols).orderBy(
        F.col(value_col).desc(), *[F.col(c).asc() for c in tie_cols]
    )
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def _class_bounds(rows: DataFrame, group_cols: Sequence[str], value_col: str, tie_cols: Sequence[str], n: int) -> DataFrame:
    """For each group of ``n`` or more classes, a lower bound ``_bound`` of its ``n``-th largest value.

    Each group's rows are dealt into classes by their ``tie_cols``; the bound is the ``n``-th largest
    of the classes' largest values.
    """
    kind = F.pmod(F.hash(*tie_cols), F.lit(16 * n)).alias("_class")
    largest = rows.groupBy(*group_cols, kind).agg(F.max(value_col).alias("_largest"))
    return largest.groupBy(*group_cols).agg(F.sort_array(F.collect_list("_largest"), asc=False).alias("_all")).where(
        F.size("_all") >= n).select(*group_cols, F.element_at("_all", n).alias("_bound"))


def top_in_windows(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, tie_cols: Sequence[str], n: int = 3,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """``top_n`` for groups of very many rows, such as all keys of a window.

    Only rows that reach a lower bound of their group's ``n``-th largest value are sorted.
    ``bounds`` may give such bounds (``group_cols``, ``_bound``); otherwise they are taken from
    ``counts``, which is then computed twice. There is at most one bound for ``n`` rows.
    """
    if bounds is None:
        bounds = _class_bounds(counts, group_cols, value_col, tie_cols, n)
    bounds = bounds.select(*[F.col(c).alias(f"_of_{c}") for c in group_cols], "_bound")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols]
    reaching = counts.join(F.broadcast(bounds), same, "left").where(
        F.col("_bound").isNull() | (F.col(value_col) >= F.col("_bound"))).select(*counts.columns)
    return top_n(reaching, group_cols, value_col, tie_cols, n)


def top_of_panes(
    panes: DataFrame, keys: Sequence[str], value_col: str, tie_cols: Sequence[str], n: int = 3,
    size_ms: int = HOUR_MS, slide_ms: int = FIVE_MINUTES_MS, parts: int | None = None,
) -> DataFrame:
    """The ``n`` largest counts of every sliding window, from counts by pane, ranked from 1.

    ``keys`` that are not among ``tie_cols`` are ranked apart from each other. Several rows for a pane add up.

    Windows are only formed for keys that may be among the first of one. Panes are added up in blocks of
    half a window. Every window holds a whole block, so the block's ``n``-th largest count is a lower bound
    of the window's. A window touches three blocks at most, so a key that reaches the bound has a third of it in
    one of them.
    """
    k = _panes(size_ms, slide_ms)
    block = (k + 1) // 2
    groups = [c for c in keys if c not in tie_cols]
    # One struct stands for the keys: null keys are equal then, and all steps share one shuffle of the panes.
    key = F.struct(*keys).alias("_key")
    dealt = panes.select("pane", key, value_col).repartition(*([parts] if parts else []), "_key")
    halves = dealt.groupBy((F.col("pane") - F.pmod(F.col("pane"), F.lit(block))).alias("_block"), "_key").agg(
        F.sum(value_col).alias("_half"))
    apart = [F.col("_key").getField(c).alias(c) for c in groups]
    bounds = _class_bounds(halves.select("_block", *apart, *[F.col("_key").getField(c).alias(c) for c in tie_cols], "_half"),
                           ["_block", *groups], "_half", tie_cols, n)

    # A window that touches a block holds it, the one before or the one after.
    near = F.explode(F.array(*[F.col("_block") + F.lit(i * block) for i in (-1, 0, 1)])).alias("_near")
    lowest = bounds.select(near, *[F.col(c).alias(f"_of_{c}") for c in groups], "_bound").groupBy(
        "_near", *[f"_of_{c}" for c in groups]).agg(F.min("_bound").alias("_lowest"), F.count("_bound").alias("_known")).where("_known = 3")
    same = [F.col("_block") == F.col("_near"), *[F.col("_key").getField(c).eqNullSafe(F.col(f"_of_{c}")) for c in groups]]
    hopeful = halves.join(F.broadcast(lowest), same, "left").where(
        F.col("_lowest").isNull() | (3 * F.col("_half") >= F.col("_lowest"))).select("_key").distinct()
    kept = dealt.select("*", "_key.*").join(hopeful.hint("shuffle_hash"), "_key", "left_semi").select("pane", *keys, value_col)

    first = F.explode(F.sequence(F.col("_block") + F.lit(block - k), F.col("_block"))).alias("_first")
    of_windows = bounds.select(first, *groups, "_bound").groupBy("_first", *groups).agg(F.max("_bound").alias("_bound"))
    return top_in_windows(
        panes_to_windows(kept, keys, size_ms, slide_ms, value_col, parts=parts), ["window_start", *groups], value_col, tie_cols, n,
        _with_bounds(of_windows, "_first", size_ms, slide_ms))


def top_in_sliding_windows(
    df: DataFrame, time_ms: Column, keys: Sequence[str], value_col: str, tie_cols: Sequence[str], n: int = 3,
    parts: int | None = None,
) -> DataFrame:
    """The ``n`` largest of the ``sliding_counts`` of every one-hour window, ranked from 1."""
    panes = (split_pane_counts(df, time_ms, keys, FIVE_MINUTES_MS, parts, value_col) if parts
             else pane_counts(df, time_ms, keys, FIVE_MINUTES_MS, value_col))
    return top_of_panes(panes, keys, value_col, tie_cols, n, parts=parts)
