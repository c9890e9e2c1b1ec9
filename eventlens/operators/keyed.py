"""Generic per-key operators with caller-supplied Python logic, on tables.

``keyed_reduce`` folds each key's records in order with a two-argument
function and emits the fold after every record. Any function will do: a key's
records are walked in order by one task. A caller who declares the function
associative (sums, minima, maxima, concatenations...) gets the same result from
a bucketed prefix scan: each ``(key, order bucket)`` group is folded on
its own, the bucket totals are folded per key into carries, and each row's
result is ``fn(carry, local fold)``. No group is larger than a bucket, so a
hot key is spread over many tasks.

``keyed_process`` runs a processor with per-key state and one pending timer
(the same processor objects as the streaming ``keyed_state_stream``) over a
table: rows are hash-partitioned by key and sorted within partitions, and a
``mapInPandas`` pass walks them, carrying each key's state across Arrow
batches. Memory stays bounded by a batch, but each key is walked by one task;
it is the general fallback for logic that cannot be cut into independent
segments, whereas the timer operators in ``operators.timers`` are segmented.
Timers still pending at the end of a key's rows fire.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, order_buckets

_B = "_reduce_bucket"


def _walked_fold(
    df: DataFrame, keys: list[str], order: list[str], values: list[str], acc_cols: list[str],
    fn: Callable[[tuple, tuple], tuple],
) -> DataFrame:
    """The rolling fold of each key in one walk over sorted partitions, one batch in memory at a time."""
    schema = T.StructType(df.schema.fields + [T.StructField(a, df.schema[c].dataType) for a, c in zip(acc_cols, values)])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        for pdf in batches:
            out = []
            heads = pdf[keys].astype(object).where(pdf[keys].notna(), None)
            for key, rec in zip(heads.itertuples(index=False, name=None), pdf[values].itertuples(index=False, name=None)):
                acc = tuple(rec) if acc is None or key != current else tuple(fn(acc, tuple(rec)))
                current = key
                out.append(acc)
            yield pd.concat([pdf, pd.DataFrame(out, columns=acc_cols, index=pdf.index)], axis=1)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(walk, schema)


def keyed_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    fn: Callable[[tuple, tuple], tuple],
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    associative: bool = False,
) -> DataFrame:
    """Add ``<value>_acc`` columns: the ordered rolling fold of ``value_cols`` per key.

    ``fn(acc, value)`` takes and returns tuples of the value columns. The first
    record of a key seeds its fold. With ``associative``, a key's records are
    folded in buckets of about ``bucket_rows`` rows, by as many tasks.
    """
    keys, order, values = list(keys), list(order_by), list(value_cols)
    acc_cols = [f"{c}_acc" for c in values]
    if not associative:
        return _walked_fold(df, keys, order, values, acc_cols, fn)
    data = df.withColumn(_B, order_buckets(df, order[0], bucket_rows))
    base_fields = list(data.schema.fields)
    acc_fields = [T.StructField(a, data.schema[c].dataType) for a, c in zip(acc_cols, values)]
    local_schema = T.StructType(base_fields + acc_fields)

    def local_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable", ignore_index=True)
        acc, out = None, []
        for rec in pdf[values].itertuples(index=False, name=None):
            acc = tuple(rec) if acc is None else tuple(fn(acc, tuple(rec)))
            out.append(acc)
        folded = pd.DataFrame(out, columns=acc_cols)
        return pd.concat([pdf, folded], axis=1)

    local = data.groupBy(*keys, _B).applyInPandas(local_fold, local_schema)

    # The last local fold of each bucket is that bucket's total.
    last = F.max_by(F.struct(*[F.col(a) for a in acc_cols]), F.struct(*[F.col(c) for c in order]))
    totals = local.groupBy(*keys, _B).agg(last.alias("_t")).select(
        *keys, _B, *[F.col(f"_t.{a}").alias(a) for a in acc_cols]
    )
    carry_fields = [T.StructField(f"_c_{a}", f.dataType) for a, f in zip(acc_cols, acc_fields)]
    key_fields = [data.schema[k] for k in keys]
    carry_schema = T.StructType(key_fields + [T.StructField(_B, T.LongType())] + carry_fields)

    def carry_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(_B, ignore_index=True)
        acc, rows = None, []
        heads = pdf[keys + [_B]].itertuples(index=False, name=None)
        bucket_totals = pdf[acc_cols].itertuples(index=False, name=None)
        for head, total in zip(heads, bucket_totals):
            rows.append((*head, *(acc or [None] * len(acc_cols))))
            acc = tuple(total) if acc is None else tuple(fn(acc, tuple(total)))
        return pd.DataFrame(rows, columns=carry_schema.fieldNames())

    carries = totals.groupBy(*keys).applyInPandas(carry_fold, carry_schema)
    joined = local.join(
        carries.select([F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)]
                       + [F.col(_B).alias("_k_b")] + [F.col(f.name) for f in carry_fields]),
        on=[F.col(k).eqNullSafe(F.col(f"_k_{i}")) for i, k in enumerate(keys)]
        + [F.col(_B) == F.col("_k_b")],
        how="left",
    ).drop(*[f"_k_{i}" for i in range(len(keys))], "_k_b")
    out_schema = T.StructType([f for f in base_fields if f.name != _B] + acc_fields)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_names = [f.name for f in carry_fields]
        for pdf in batches:
            results = []
            for carry, local_acc in zip(
                pdf[carry_names].itertuples(index=False, name=None),
                pdf[acc_cols].itertuples(index=False, name=None),
            ):
                if all(pd.isna(c) for c in carry):
                    results.append(local_acc)
                else:
                    results.append(tuple(fn(tuple(carry), tuple(local_acc))))
            out = pdf.drop(columns=carry_names + acc_cols + [_B])
            yield pd.concat([out.reset_index(drop=True),
                             pd.DataFrame(results, columns=acc_cols)], axis=1)

    return joined.mapInPandas(combine, out_schema)


def keyed_process(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    processor,
) -> DataFrame:
    """Walk each key's rows in order through ``processor`` (state and timers), on a table.

    ``processor`` follows the ``eventlens.streaming.stateful.Processor`` protocol:
    ``process(key, rows, state, watermark_ms)`` and ``expire(key, state, watermark_ms)``
    return ``(output rows, new state, timer)``. After a key's last row, its
    pending timer fires (``expire`` with an unbounded watermark).
    """
    keys, order = list(keys), list(order_by)
    end_of_input = 2**62
    ordered = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    out_fields = processor.output_schema.fieldNames()

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, state, out = None, None, []

        def finish(key, st):
            if st is not None:
                rows, _, _ = processor.expire(key, st, end_of_input)
                out.extend(rows)

        for pdf in batches:
            if not len(pdf):
                continue
            key_frame = pdf[keys]
            change = (key_frame != key_frame.shift()).any(axis=1) | key_frame.isna().ne(
                key_frame.shift().isna()).any(axis=1)
            starts = list(pdf.index[change]) + [len(pdf)]
            for a, b in zip(starts[:-1], starts[1:]):
                chunk = pdf.iloc[a:b].reset_index(drop=True)
                key = tuple(None if pd.isna(v) else v for v in chunk.loc[0, keys])
                if key != current_key:
                    if current_key is not None:
                        finish(current_key, state)
                    current_key, state = key, None
                rows, state, _ = processor.process(key, chunk, state, -1)
                out.extend(rows)
            if out:
                yield pd.DataFrame(out, columns=out_fields)
                out.clear()
        if current_key is not None:
            finish(current_key, state)
        if out:
            yield pd.DataFrame(out, columns=out_fields)

    return ordered.mapInPandas(walk, processor.output_schema)
