"""Per-key state and event-time timers on streams.

``keyed_state_stream`` runs a *processor* per key with Spark's
``applyInPandasWithState``: Spark shuffles rows by key, keeps each key's state
in the checkpointed state store and calls the processor once per key and
micro-batch. The processor sees the key's new rows sorted by the order
columns, its previous state, and the current event-time watermark; it returns
output rows, the new state and an optional timer (epoch ms). When the
watermark passes a key's timer, the processor's ``expire`` is called.

With an event time, rows wait in the state store until the watermark reaches
them, so the processor sees each key's rows in order of time however they fall
into micro-batches. A row whose time the processor has already passed for its key
cannot be taken in order any more; it is given out as a late row.

A key's waiting rows and those of one micro-batch are held together, which the
watermark's delay and ``maxFilesPerTrigger`` bound.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


#: Marks late rows, and starts the names of their columns.
IS_LATE, LATE = "is_late", "late_"


class Processor(Protocol):
    state_schema: T.StructType
    output_schema: T.StructType

    def process(
        self, key: tuple, rows: pd.DataFrame, state: tuple | None, watermark_ms: int
    ) -> tuple[list[tuple], tuple | None, int | None]: ...

    def expire(self, key: tuple, state: tuple, watermark_ms: int) -> tuple[list[tuple], tuple | None, int | None]: ...


def keyed_state_stream(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    processor: Processor,
    event_time: str | None = None,
    delay: str = "0 seconds",
) -> DataFrame:
    """Apply ``processor`` per key with state kept across micro-batches (append mode).

    With ``event_time`` (a timestamp column), a watermark with ``delay`` drives
    timers and releases rows in order. The result then also has each late row, with
    the columns of ``df`` but the event time named ``late_...`` and all others null;
    ``on_time_rows`` and ``late_rows`` tell the two apart. Without it, the processor
    takes rows as they arrive, keeps state and sets no timers.
    """
    order = list(order_by)
    out_fields = processor.output_schema.fieldNames()
    late_fields = [T.StructField(f"{LATE}{f.name}", f.dataType) for f in df.schema if f.name != event_time]

    def filled(frame: pd.DataFrame) -> pd.DataFrame:
        empty = pd.Series([None] * len(frame), dtype=object)
        names = [*out_fields, IS_LATE, *(f.name for f in late_fields)]
        return pd.DataFrame({n: frame[n].reset_index(drop=True) if n in frame else empty for n in names})

    def as_they_arrive(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values(order, kind="stable", ignore_index=True)
        out, new_state, _ = processor.process(key, rows, state.get if state.exists else None, -1)
        if new_state is None:
            state.remove()
        else:
            state.update(new_state)
        if out:
            yield pd.DataFrame(out, columns=out_fields)

    def in_order(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        held, timer, current, passed = pickle.loads(state.get[0]) if state.exists else (None, None, None, None)
        frames = [f for f in [held, *([] if state.hasTimedOut else batches)] if f is not None and len(f)]
        out = []
        if frames:
            rows = pd.concat(frames, ignore_index=True)
            if passed is not None:
                late = rows["_event_ms"] <= passed
                if late.any():
                    yield filled(rows[late].add_prefix(LATE).assign(**{IS_LATE: True}))
                    rows = rows[~late]
            reached = rows["_event_ms"] <= watermark
            ready, held = rows[reached], rows[~reached]
            if len(ready):
                ready = ready.sort_values(order, kind="stable", ignore_index=True)
                out, current, timer = processor.process(key, ready, current, watermark)
                passed = int(ready["_event_ms"].max())
        while timer is not None and timer <= watermark:
            passed = timer
            fired, current, timer = processor.expire(key, current, watermark)
            out = out + fired
            if timer is not None and timer <= passed:
                raise ValueError(f"a timer that fired at {passed} was set again for {timer}")
        waits = held is not None and len(held) > 0
        if current is None and not waits:
            state.remove()
        else:
            state.update((pickle.dumps((held if waits else None, timer, current, passed)),))
            next_times = [t for t in (timer, held["_event_ms"].min() if waits else None) if t is not None]
            if next_times:
                state.setTimeoutTimestamp(max(int(min(next_times)), watermark + 1))
        if out:
            yield filled(pd.DataFrame(out, columns=out_fields).assign(**{IS_LATE: False}))

    if not event_time:
        return df.groupBy(*keys).applyInPandasWithState(
            as_they_arrive, processor.output_schema, processor.state_schema, "append", GroupStateTimeout.NoTimeout)
    timed = df.withColumn("_event_ms", F.unix_millis(event_time)).withWatermark(event_time, delay)
    # Spark would drop rows whose time is behind the watermark, so the column that carries it is null from here on.
    timed = timed.withColumn(event_time, F.lit(None).cast("timestamp").alias(
        event_time, metadata=timed.schema[event_time].metadata))
    schema = T.StructType([*processor.output_schema, T.StructField(IS_LATE, T.BooleanType()), *late_fields])
    return timed.groupBy(*keys).applyInPandasWithState(
        in_order, schema, "held binary", "append", GroupStateTimeout.EventTimeTimeout)


def on_time_rows(result: DataFrame) -> DataFrame:
    """The processor's output in what ``keyed_state_stream`` gave with an event time."""
    return result.where(~F.col(IS_LATE)).select(*[c for c in result.columns if c != IS_LATE and not c.startswith(LATE)])


def late_rows(result: DataFrame) -> DataFrame:
    """The late input rows in what ``keyed_state_stream`` gave with an event time."""
    return result.where(IS_LATE).select(*[F.col(c).alias(c.removeprefix(LATE)) for c in result.columns if c.startswith(LATE)])


class RunningCount:
    """Count so far of each key at every row: ``keys..., <id cols>, n``."""

    def __init__(self, key_fields: Sequence[T.StructField], id_fields: Sequence[T.StructField]):
        self.ids = [f.name for f in id_fields]
        self.state_schema = T.StructType([T.StructField("n", T.LongType())])
        self.output_schema = T.StructType(
            [*id_fields, *key_fields, T.StructField("n", T.LongType())]
        )

    def process(self, key, rows, state, watermark_ms):
        n = state[0] if state else 0
        out = []
        for rec in rows[self.ids].itertuples(index=False):
            n += 1
            out.append((*[int(x) for x in rec], *key, n))
        return out, (n,), None

    def expire(self, key, state, watermark_ms):
        return [], state, None


class RisingAlert:
    """Rising-value alert with one pending timer per key (see ``operators.timers.rising_alerts``)."""

    def __init__(self, time_col: str, value_col: str, key_name: str, duration_ms: int = 1000):
        self.time_col, self.value_col = time_col, value_col
        self.duration = duration_ms
        self.state_schema = T.StructType(
            [T.StructField("last", T.DoubleType()), T.StructField("due", T.LongType())]
        )
        self.output_schema = T.StructType(
            [T.StructField(key_name, T.StringType()), T.StructField("alert_ms", T.LongType())]
        )

    def process(self, key, rows, state, watermark_ms):
        last, due = (state if state else (None, None))
        out = []
        for t, v in zip(rows[self.time_col], rows[self.value_col]):
            t, v = int(t), float(v)
            if due is not None and due <= t:
                out.append((key[0], due))
                due = None
            if last is not None:
                if v < last:
                    due = None
                elif v > last and due is None:
                    due = t + self.duration
            last = v
        return out, (last, due), due

    def expire(self, key, state, watermark_ms):
        last, due = state
        if due is not None and due <= watermark_ms:
            return [(key[0], due)], (last, None), None
        return [], state, due


class TimerAverage:
    """Cumulative total and count emitted by a re-arming timer (``operators.timers.timer_totals``)."""

    def __init__(self, time_col: str, value_col: str, key_name: str, delay_ms: int = 10_000,
                 value_type: T.DataType = T.LongType()):
        self.time_col, self.value_col = time_col, value_col
        self.delay = delay_ms
        self.value_type = value_type
        self.state_schema = T.StructType([
            T.StructField("total", value_type), T.StructField("n", T.LongType()),
            T.StructField("due", T.LongType()),
        ])
        self.output_schema = T.StructType([
            T.StructField(key_name, T.StringType()), T.StructField("due_ms", T.LongType()),
            T.StructField("total", value_type), T.StructField("n", T.LongType()),
            T.StructField("avg", T.DoubleType()),
        ])

    def _cast(self, v):
        return int(v) if isinstance(self.value_type, T.LongType) else float(v)

    def process(self, key, rows, state, watermark_ms):
        total, n, due = state if state else (self._cast(0), 0, None)
        out = []
        for t, v in zip(rows[self.time_col], rows[self.value_col]):
            t = int(t)
            if due is not None and t >= due:
                out.append((key[0], due, total, n, total / n))
                due = None
            total, n = total + self._cast(v), n + 1
            if due is None:
                due = t + self.delay
        return out, (total, n, due), due

    def expire(self, key, state, watermark_ms):
        total, n, due = state
        if due is not None and due <= watermark_ms:
            return [(key[0], due, total, n, total / n)], (total, n, None), None
        return [], state, due
