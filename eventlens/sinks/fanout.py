"""Feed one micro-batch to several sinks while reading it once.

The batch is persisted, every branch writes its own projection of it, and the
cached data is released. Each branch is a function taking the shared frame.
Call this inside ``foreachBatch``; whole tables are read once for each sink
instead, since caching them costs more than their column-pruned scans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def fan_out(df: DataFrame, branches: Sequence[Callable[[DataFrame], None]]) -> None:
    shared = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for write in branches:
            write(shared)
    finally:
        shared.unpersist()
