"""Per-key timers over tables: timer averages, rising-value alerts, keyed notices.

A keyed timer job walks each key's records in time order, keeps a little state
(a pending due time, the previous value) and emits a row when a timer fires.
A timer due at ``d`` fires before a record stamped ``d`` or later is taken, and
timers still pending at the end of the input fire.

Most keys have few records. Tasks take many such keys one after the other, sorted,
and hold one batch of records at a time, so the cost of a key is that of its records.

Walking the whole history of a key with very many records would put them all in a
single task. Its records are cut into chunks of bounded size by time
ranges instead, and the walk is decomposed exactly: the state entering a chunk is a
pending due time that is always below the chunk's first time plus the delay,
so only the chunk's first records can be where that timer is settled. Each
chunk computes a small transfer table (entry point to exit state) with a
sorted search and a backward pass in numpy, one pass per key composes the
tables in time order (its input is only the transfer tables), and a last pass
per chunk emits the firings. Every task holds at most one chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, order_buckets, running_aggregates

if TYPE_CHECKING:
    import numpy as np
    import pyarrow as pa


def _split_by_size(
    df: DataFrame, counted: DataFrame, keys: Sequence[str], bucket_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """``df`` without and with only the keys that have over ``bucket_rows`` rows in ``counted``; None if no key has."""
    large = counted.groupBy(*keys).count().where(F.col("count") > bucket_rows).drop("count").collect()
    if not large:
        return df, None
    # At most one row for each ``bucket_rows`` rows of the input.
    names = [f"_large{i}" for i in range(len(keys))]
    listed = F.broadcast(df.sparkSession.createDataFrame(large, df.select(*keys).schema).toDF(*names))
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    return df.join(listed, same, "left_anti"), df.join(listed, same, "left_semi")


def _changes(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Whether each row but the first differs from the one before in any of ``columns``."""
    import numpy as np

    codes = [batch[c].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False) for c in columns]
    return np.any([np.diff(c) != 0 for c in codes], axis=0)


def _key_runs(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[tuple[tuple, int, int]]:
    """Each stretch of rows with the same key: the key, the first row and the one after the last."""
    bounds = [0, *(_changes(batch, keys).nonzero()[0] + 1).tolist(), batch.num_rows]
    for a, b in zip(bounds, bounds[1:]):
        yield tuple(batch[k][a].as_py() for k in keys), a, b


def _walk_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], walk: Callable, name: str
) -> DataFrame:
    """The times at which each key's timer fires, as ``keys..., name``.

    ``walk(due, *columns)`` takes some of a key's next records in ``order`` and the
    time at which its timer is due (None if it has none), and returns the times fired
    before or at those records, and the new due time. What is due after a key's last record fires.
    """
    import pyarrow as pa
    from pyspark.sql import types as T

    def fired(batches):
        key, due, kinds = None, None, None

        def rows(found):
            held = [pa.array([k[i] for k, times in found for _ in times], kind) for i, kind in enumerate(kinds)]
            return pa.RecordBatch.from_arrays([*held, pa.array([t for _, times in found for t in times], pa.int64())], [*keys, name])

        for batch in batches:
            if not batch.num_rows:
                continue
            kinds, found = [batch[k].type for k in keys], []
            values = [batch[c].to_numpy(zero_copy_only=False).tolist() for c in columns]
            for current, a, b in _key_runs(batch, keys):
                if current != key:
                    if due is not None:
                        found.append((key, [due]))
                    key, due = current, None
                times, due = walk(due, *(v[a:b] for v in values))
                found.append((key, times))
            yield rows(found)
        if due is not None:
            yield rows([(key, [due])])

    schema = T.StructType([*(df.schema[k] for k in keys), T.StructField(name, T.LongType())])
    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(fired, schema)


def timer_firings(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    delay_ms: int,
    distinct_on: Sequence[str] | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Firing times of a re-arming timer per key: ``keys..., due_ms``.

    The first record sets a timer due at its time plus ``delay_ms``. When a record
    at or after the due time arrives, the timer fires first and that record sets
    the next timer; records taken while a timer is pending set none. The timer
    pending at the end fires. So the records that set timers form a chain
    ``c' = first record at or after c + delay``, and the firings are ``c + delay``.

    A key of up to ``bucket_rows`` records is walked in one task. For larger ones
    the chain is computed exactly without that:

    1. Records are cut into chunks of bounded size by ranges of time. Inside a
       chunk, ``next[i]`` (the first record at or after ``t[i] + delay``) is a
       sorted search, and a backward pass gives, for every record, the due time
       still pending when the chain leaves the chunk through it.
    2. The chain enters a chunk at the first record at or after the due time
       pending from earlier chunks, which is always below the chunk's first
       time plus the delay; only those records (and one more) can be entry
       points. Their exit dues form a small transfer table per chunk, and one
       pass per key composes the tables in time order to find each chunk's
       actual entry record.
    3. A last pass per chunk follows ``next`` from the entry and emits the dues.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import types as T

    keys = list(keys)
    records = df.select(*keys, time_col, *([id_col] if distinct_on else []))
    if distinct_on:
        records = records.distinct()
    records = records.select(*keys, F.col(time_col).alias("_t"))
    delay = int(delay_ms)

    def walk(due, times):
        fires = []
        for t in times:
            if due is None or t >= due:
                if due is not None:
                    fires.append(due)
                due = t + delay
        return fires, due

    small, large = _split_by_size(records, df, keys, bucket_rows)
    walked = _walk_keys(small, keys, ["_t"], ["_t"], walk, "due_ms")
    if large is None:
        return walked
    chunked = large.withColumn("_chunk", order_buckets(large, "_t", bucket_rows))
    key_fields = [chunked.schema[k] for k in keys]
    fire_schema = T.StructType(key_fields + [T.StructField("due_ms", T.LongType())])

    def chain_links(t: "np.ndarray"):
        nxt = np.searchsorted(t, t + delay, side="left")
        exit_due = np.empty(len(t), dtype=np.int64)
        for i in range(len(t) - 1, -1, -1):
            j = nxt[i]
            exit_due[i] = exit_due[j] if j < len(t) else t[i] + delay
        return nxt, exit_due

    table_schema = T.StructType(key_fields + [
        T.StructField("_chunk", T.LongType()), T.StructField("_until", T.LongType()),
        T.StructField("_exit", T.LongType()),
    ])

    def transfer_table(pdf: "pd.DataFrame") -> "pd.DataFrame":
        t = np.sort(pdf["_t"].to_numpy(dtype=np.int64))
        _, exit_due = chain_links(t)
        stop = min(len(t), int(np.searchsorted(t, t[0] + delay, side="left")) + 1)
        cand, ex = t[:stop], exit_due[:stop]
        # Chains from neighbouring entry records merge quickly: keep one row per run
        # of equal exits, holding the run's last entry time.
        last_of_run = np.append(ex[1:] != ex[:-1], True)
        out = pdf[keys].iloc[[0] * int(last_of_run.sum())].reset_index(drop=True)
        out["_chunk"] = pdf["_chunk"].iloc[0]
        out["_until"] = cand[last_of_run]
        out["_exit"] = ex[last_of_run]
        return out

    tables = chunked.groupBy(*keys, "_chunk").applyInPandas(transfer_table, table_schema)
    entry_schema = T.StructType(key_fields + [
        T.StructField("_chunk", T.LongType()), T.StructField("_pending", T.LongType()),
    ])

    def compose(pdf: "pd.DataFrame") -> "pd.DataFrame":
        pdf = pdf.sort_values(["_chunk", "_until"], ignore_index=True)
        pending = None
        rows = []
        head = pdf.iloc[0][keys].tolist()
        for chunk, part in pdf.groupby("_chunk", sort=True):
            until = part["_until"].to_numpy(dtype=np.int64)
            exits = part["_exit"].to_numpy(dtype=np.int64)
            p = 0 if pending is None else int(np.searchsorted(until, pending, side="left"))
            if p < len(until):
                rows.append((*head, int(chunk), pending))
                pending = int(exits[p])
        return pd.DataFrame(rows, columns=entry_schema.fieldNames())

    entries = tables.groupBy(*keys).applyInPandas(compose, entry_schema)
    on = [F.col(k).eqNullSafe(F.col(f"_e{i}")) for i, k in enumerate(keys)]
    with_entry = chunked.join(
        entries.select(*[F.col(k).alias(f"_e{i}") for i, k in enumerate(keys)],
                       F.col("_chunk").alias("_echunk"), "_pending"),
        on=on + [F.col("_chunk") == F.col("_echunk")],
        how="inner",
    ).select(*keys, "_chunk", "_t", "_pending")

    def emit(pdf: "pd.DataFrame") -> "pd.DataFrame":
        t = np.sort(pdf["_t"].to_numpy(dtype=np.int64))
        nxt, _ = chain_links(t)
        pending = pdf["_pending"].iloc[0]
        i = 0 if pd.isna(pending) else int(np.searchsorted(t, int(pending), side="left"))
        dues = []
        while i < len(t):
            dues.append(int(t[i]) + delay)
            i = int(nxt[i])
        out = pdf[keys].iloc[[0] * len(dues)].reset_index(drop=True)
        out["due_ms"] = pd.Series(dues, dtype="int64")
        return out

    return walked.unionByName(with_entry.groupBy(*keys, "_chunk").applyInPandas(emit, fire_schema))


def _with_timers(
    records: DataFrame, keys: Sequence[str], time_col: str, value_col: str, delay_ms: int, copies: bool
) -> DataFrame:
    """``keys..., due_ms, value_col``: each record with the time at which the timer fires that is pending once it is taken.

    With ``copies``, rows that are the same in all columns are one record. They are neighbours
    once a task's rows are sorted, so no table of the records is needed to find them.
    """
    import numpy as np
    import pyarrow as pa
    from pyspark.sql import types as T

    columns = records.columns

    def marked(batches):
        key, due, last = None, None, None
        for batch in batches:
            if copies and batch.num_rows:
                first, before = ([c[i].as_py() for c in batch.columns] for i in (0, -1))
                batch = batch.filter(pa.array(np.append(first != last, _changes(batch, columns))))
                last = before
            if not batch.num_rows:
                continue
            times, dues = batch[time_col].to_numpy(zero_copy_only=False).tolist(), []
            for current, a, b in _key_runs(batch, keys):
                if current != key:
                    key, due = current, None
                for t in times[a:b]:
                    if due is None or t >= due:
                        due = t + delay_ms
                    dues.append(due)
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in keys), pa.array(dues, pa.int64()), batch[value_col]], [*keys, "due_ms", value_col])

    schema = T.StructType([*(records.schema[k] for k in keys), T.StructField("due_ms", T.LongType()), records.schema[value_col]])
    order = [*keys, time_col, *(c for c in columns if copies and c not in (*keys, time_col))]
    return records.repartition(*keys).sortWithinPartitions(*order).mapInArrow(marked, schema)


def timer_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    delay_ms: int,
    distinct_on: Sequence[str] | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Cumulative ``total`` and ``n`` of ``value_col`` emitted at each timer firing.

    Totals cover all of the key's records strictly before the due time and are
    never reset. Output: ``keys..., due_ms, total, n``.

    The records taken while a timer is pending, with the one that set it, are those between the
    firing before and its own. So a key of up to ``bucket_rows`` records is walked once, its
    records are added up by timer, and only these sums are run through in order. Larger keys
    take the chunked firings and the bucketed prefix scan.
    """
    records = df.select(*keys, time_col, id_col, value_col)
    small, large = _split_by_size(records, df, keys, bucket_rows)
    timed = _with_timers(small, keys, time_col, value_col, int(delay_ms), copies=bool(distinct_on))
    so_far = Window.partitionBy(*keys).orderBy("due_ms").rowsBetween(Window.unboundedPreceding, 0)
    totals = timed.groupBy(*keys, "due_ms").agg(F.sum(value_col).alias("total"), F.count(value_col).alias("n")).select(
        *keys, "due_ms", F.sum("total").over(so_far).alias("total"), F.sum("n").over(so_far).alias("n"))
    if large is None:
        return totals
    return totals.unionByName(_totals_of_large_keys(
        large.distinct() if distinct_on else large, keys, time_col, id_col, value_col, delay_ms, bucket_rows))


def _totals_of_large_keys(
    records: DataFrame, keys: Sequence[str], time_col: str, id_col: str, value_col: str, delay_ms: int, bucket_rows: int
) -> DataFrame:
    """``timer_totals`` of distinct ``records`` without holding a key's records in one task."""
    fires = timer_firings(records, keys, time_col, id_col, delay_ms, bucket_rows=bucket_rows)
    value_type = records.schema[value_col].dataType
    events = records.select(
        *keys,
        F.col(time_col).alias("_t"),
        F.lit(1).alias("_kind"),
        F.col(id_col).alias("_id"),
        F.col(value_col).alias("_v"),
    ).unionByName(
        fires.select(
            *keys,
            F.col("due_ms").alias("_t"),
            F.lit(0).alias("_kind"),
            F.lit(None).cast("bigint").alias("_id"),
            F.lit(None).cast(value_type).alias("_v"),
        )
    )
    # Firings sort before records stamped at the same time, so "strictly before" holds.
    scanned = running_aggregates(
        events, ["_t", "_kind", "_id"], {"total": ("sum", "_v"), "n": ("count", "_v")}, keys,
        bucket_rows=bucket_rows,
    )
    return scanned.where(F.col("_kind") == 0).select(
        *keys, F.col("_t").alias("due_ms"), "total", "n"
    )


def rising_alerts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    duration_ms: int = 1000,
    distinct_on: Sequence[str] | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Alert when a key's value has risen and not dropped for ``duration_ms``.

    Walking records in ``(time, id)`` order with the previous value and at most
    one pending timer: a pending timer due at ``d <= t`` fires before the record
    at ``t``; then a value below the previous one cancels the pending timer, one
    above it with no timer pending sets a timer at ``t + duration``, and an equal
    value or the first record changes nothing. Pending timers fire at the end.
    Output: ``keys..., alert_ms``.

    The previous value of every record comes from the bucketed prefix scan. A key of
    up to ``bucket_rows`` records is then walked in one task; the records of larger ones
    are cut into bounded chunks by time, and the walk stays exact. Inside a chunk, a backward pass gives for
    every record the timer still pending at the chunk's end if the walk reaches
    that record with no timer pending. A timer pending on entry is due before
    the chunk's first time plus the duration, so it is settled (fired or
    cancelled) within the chunk's first records; those records form a small
    transfer table. One pass per key composes the tables in time order, firing
    or cancelling each entering timer, and a last pass per chunk walks from the
    settled record and emits the firings inside the chunk.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import types as T

    keys = list(keys)
    marked = running_aggregates(
        df.select(*keys, time_col, id_col, value_col),
        [time_col, id_col],
        {"_prev_v": ("prev", value_col)},
        keys,
        distinct_on=distinct_on,
        bucket_rows=bucket_rows,
    )
    v, pv = F.col(value_col), F.col("_prev_v")
    steps = marked.select(
        *keys,
        F.col(time_col).alias("_t"),
        F.col(id_col).alias("_i"),
        F.coalesce(v > pv, F.lit(False)).alias("_rise"),
        F.coalesce(v < pv, F.lit(False)).alias("_drop"),
    )
    dur = int(duration_ms)

    def walk(due, times, rises, drops):
        fires = []
        for t, rise, drop in zip(times, rises, drops):
            if due is not None and due <= t:
                fires.append(due)
                due = None
            if drop:
                due = None
            elif rise and due is None:
                due = t + dur
        return fires, due

    small, large = _split_by_size(steps, df, keys, bucket_rows)
    walked = _walk_keys(small, keys, ["_t", "_i"], ["_t", "_rise", "_drop"], walk, "alert_ms")
    if large is None:
        return walked
    chunked = large.withColumn("_chunk", order_buckets(large, "_t", bucket_rows))
    key_fields = [chunked.schema[k] for k in keys]
    none = np.iinfo(np.int64).min
    fire_schema = T.StructType(key_fields + [T.StructField("alert_ms", T.LongType())])

    def sorted_steps(pdf: "pd.DataFrame"):
        pdf = pdf.sort_values(["_t", "_i"], kind="stable", ignore_index=True)
        return (pdf["_t"].to_numpy(dtype=np.int64), pdf["_rise"].to_numpy(dtype=bool),
                pdf["_drop"].to_numpy(dtype=bool))

    def settle_points(t, drop):
        # For a timer set at record i: the first later drop, and the first record at or after its due.
        n = len(t)
        next_drop = np.full(n + 1, n, dtype=np.int64)
        for i in range(n - 1, -1, -1):
            next_drop[i] = i if drop[i] else next_drop[i + 1]
        reach = np.searchsorted(t, t + dur, side="left")
        return next_drop, reach

    def exits(t, rise, drop):
        # exit[i]: the due pending at the chunk's end when record i is taken with no timer pending.
        n = len(t)
        next_drop, reach = settle_points(t, drop)
        out = np.full(n + 1, none, dtype=np.int64)
        for i in range(n - 1, -1, -1):
            if rise[i]:
                r = min(reach[i], next_drop[i + 1])
                out[i] = out[r] if r < n else t[i] + dur
            else:
                out[i] = out[i + 1]
        return out

    table_schema = T.StructType(key_fields + [
        T.StructField("_chunk", T.LongType()), T.StructField("_until", T.LongType()),
        T.StructField("_exit", T.LongType()), T.StructField("_drop_t", T.LongType()),
    ])

    def transfer_table(pdf: "pd.DataFrame") -> "pd.DataFrame":
        t, rise, drop = sorted_steps(pdf)
        ex = exits(t, rise, drop)
        stop = min(len(t), int(np.searchsorted(t, t[0] + dur, side="left")) + 1)
        drops = np.flatnonzero(drop[:stop])
        # An entering timer is settled at the first record at or after its due, or
        # at the first drop, whichever comes first: records after that drop never are.
        if len(drops):
            stop = int(drops[0]) + 1
        cand, cex = t[:stop], ex[:stop]
        # Neighbouring entry records usually lead to the same exit: one row per run.
        last_of_run = np.append(cex[1:] != cex[:-1], True)
        out = pdf[keys].iloc[[0] * int(last_of_run.sum())].reset_index(drop=True)
        out["_chunk"] = pdf["_chunk"].iloc[0]
        out["_until"] = cand[last_of_run]
        out["_exit"] = [None if x == none else int(x) for x in cex[last_of_run]]
        out["_drop_t"] = int(t[drops[0]]) if len(drops) else None
        return out

    tables = chunked.groupBy(*keys, "_chunk").applyInPandas(transfer_table, table_schema)
    entry_schema = T.StructType(key_fields + [
        T.StructField("_chunk", T.LongType()), T.StructField("_pending", T.LongType()),
        T.StructField("_fired", T.LongType()),
    ])

    def compose(pdf: "pd.DataFrame") -> "pd.DataFrame":
        pdf = pdf.sort_values(["_chunk", "_until"], ignore_index=True)
        head = pdf.iloc[0][keys].tolist()
        pending, rows = None, []
        for chunk, part in pdf.groupby("_chunk", sort=True):
            until = part["_until"].to_numpy(dtype=np.int64)
            cexit = part["_exit"].tolist()
            drop_t = part["_drop_t"].iloc[0]
            if pending is None:
                rows.append((*head, int(chunk), None, None))
                nxt = cexit[0]
            elif not pd.isna(drop_t) and int(drop_t) < pending:
                # A drop comes before the due time: the entering timer is cancelled.
                rows.append((*head, int(chunk), pending, None))
                nxt = cexit[-1]
            else:
                p = int(np.searchsorted(until, pending, side="left"))
                if p >= len(until):
                    continue
                rows.append((*head, int(chunk), pending, pending))
                nxt = cexit[p]
            pending = None if pd.isna(nxt) else int(nxt)
        if pending is not None:
            rows.append((*head, None, None, pending))
        return pd.DataFrame(rows, columns=entry_schema.fieldNames())

    entries = tables.groupBy(*keys).applyInPandas(compose, entry_schema)
    carried = entries.where(F.col("_fired").isNotNull()).select(*keys, F.col("_fired").alias("alert_ms"))
    starts = entries.where(F.col("_chunk").isNotNull())
    on = [F.col(k).eqNullSafe(F.col(f"_e{i}")) for i, k in enumerate(keys)]
    with_start = chunked.join(
        starts.select(*[F.col(k).alias(f"_e{i}") for i, k in enumerate(keys)],
                      F.col("_chunk").alias("_echunk"), "_pending"),
        on=on + [F.col("_chunk") == F.col("_echunk")],
        how="inner",
    ).select(*keys, "_chunk", "_t", "_i", "_rise", "_drop", "_pending")

    def emit(pdf: "pd.DataFrame") -> "pd.DataFrame":
        t, rise, drop = sorted_steps(pdf)
        next_drop, reach = settle_points(t, drop)
        n, fires = len(t), []
        pending = pdf["_pending"].iloc[0]
        if pd.isna(pending):
            i = 0
        else:
            # Start where the entering timer was settled (its firing is emitted by the
            # composition step), with no timer pending.
            i = int(min(np.searchsorted(t, int(pending), side="left"), next_drop[0]))
        while i < n:
            if not rise[i]:
                i += 1
                continue
            due = int(t[i]) + dur
            r = min(reach[i], next_drop[i + 1])
            if r >= n:
                break
            if t[r] >= due:
                fires.append(due)
            i = int(r)
        out = pdf[keys].iloc[[0] * len(fires)].reset_index(drop=True)
        out["alert_ms"] = pd.Series(fires, dtype="int64")
        return out

    inside = with_start.groupBy(*keys, "_chunk").applyInPandas(emit, fire_schema)
    return walked.unionByName(inside).unionByName(carried)


def above_baseline_alerts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    duration_ms: int = 1000,
    baseline_order: Sequence[str] | None = None,
) -> DataFrame:
    """Alert ``duration_ms`` after every record whose value is above the key's first value.

    The baseline is the value of the key's first record by ``baseline_order``
    (default ``(time, id)``). Alerts with equal key and time fire once; drops
    cancel nothing. Output: ``keys..., alert_ms``.
    """
    order = list(baseline_order or [time_col, id_col])
    baseline = df.groupBy(*keys).agg(
        F.min_by(F.col(value_col), F.struct(*[F.col(c) for c in order])).alias("_baseline")
    )
    # One row for each key and time first: nothing after the join needs a key's rows together,
    # so Spark can split a hot key's share of it.
    highest = df.groupBy(*keys, time_col).agg(F.max(value_col).alias("_highest"))
    above = highest.join(baseline, on=list(keys)).where(F.col("_highest") > F.col("_baseline"))
    return above.select(*keys, (F.col(time_col) + F.lit(duration_ms)).alias("alert_ms"))


def keyed_timer_notices(
    records: DataFrame, key_col: str, time_col: str, id_col: str, delay_ms: int = 0
) -> DataFrame:
    """Notices and firings of per-key timers set by each record.

    Each record gives three rows with its id, key and ``t = time + delay``: kinds
    ``arrival``, ``key`` and ``timer_set``. Each distinct ``(key, t)`` gives one
    ``timer_fired`` row with a null id: timers with equal key and time fire once.
    Output: ``kind, line_id, key, t``.
    """
    t = F.col(time_col) + F.lit(delay_ms)
    notices = records.select(
        F.explode(F.array(F.lit("arrival"), F.lit("key"), F.lit("timer_set"))).alias("kind"),
        F.col(id_col).alias("line_id"),
        F.col(key_col).alias("key"),
        t.alias("t"),
    )
    fired = (
        records.select(F.col(key_col).alias("key"), t.alias("t"))
        .distinct()
        .select(
            F.lit("timer_fired").alias("kind"),
            F.lit(None).cast("bigint").alias("line_id"),
            "key",
            "t",
        )
    )
    return notices.unionByName(fired)
