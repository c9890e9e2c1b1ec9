"""Writes of latest values into a key-value store, safe to replay.

The store client is supplied by the caller as a zero-argument factory, which
is called once per Spark partition on the executors (a client holds a
connection and cannot be shipped). Each value is stored together with its
order stamp; a write only replaces a value whose stamp is older, so writing
the same records again, or an older record after a newer one, changes
nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Row


class KeyValueClient(Protocol):
    def get(self, key: str) -> str | None: ...

    def set(self, key: str, value: str) -> None: ...


def _encode(value: str | None, stamp: int) -> str:
    return json.dumps({"value": value, "stamp": stamp})


def decode(raw: str | None) -> tuple[str | None, int | None]:
    """Split a stored entry into its value and order stamp."""
    if raw is None:
        return None, None
    entry = json.loads(raw)
    return entry["value"], entry["stamp"]


def put_if_newer(client: KeyValueClient, key: str, value: str | None, stamp: int) -> bool:
    """Store ``value`` under ``key`` unless the stored stamp is at least ``stamp``."""
    _, current = decode(client.get(key))
    if current is not None and current >= stamp:
        return False
    client.set(key, _encode(value, stamp))
    return True


def write_latest_values(
    df: DataFrame,
    client_factory: Callable[[], KeyValueClient],
    key_col: str = "key",
    value_col: str = "value",
    stamp_col: str = "click_id",
) -> None:
    """Write ``key -> value`` rows to the store, each only if newer than what it holds.

    ``df`` should already hold one row per key (the newest); rows are reduced per
    key by Spark before reaching the store, never collected on the driver.
    """
    keyed = df.select(key_col, value_col, stamp_col)

    def write_partition(rows: Iterable[Row]) -> None:
        client = client_factory()
        for r in rows:
            put_if_newer(client, r[key_col], r[value_col], int(r[stamp_col]))

    keyed.foreachPartition(write_partition)
