"""A latest-value table kept as versioned snapshots in a shared folder.

Each merge writes a complete new snapshot ``v=<version>`` computed by Spark
from the previous snapshot and the new rows: per key, the row with the
greatest order wins. A snapshot counts only once Spark's committer has
written its ``_SUCCESS`` marker, so a failed write is invisible and simply
redone. Version numbers come from the caller (a micro-batch id), so merging
the same batch again rewrites the same snapshot from the same predecessor and
changes nothing; and since the order column is stored with each row, an older
row can never replace a newer one whatever the arrival order.

Snapshots are never deleted here; retention is left to the table's owner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.latest import latest_by_key


class LatestValueTable:
    """One row per key: the row with the greatest ``order`` among all rows merged so far."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        columns: Sequence[str],
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.columns = list(columns)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Committed snapshot versions, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[2:]))
        return sorted(found)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:020d}"

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed snapshot (older than ``before`` when given), or None."""
        versions = [v for v in self.versions() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(self._version_path(versions[-1])).select(*self.columns)

    def initialize(self, rows: DataFrame) -> None:
        """Create version 0 from ``rows`` unless the table already has a snapshot."""
        if not self.versions():
            self._write(rows, 0, None)

    def merge(self, rows: DataFrame, version: int) -> None:
        """Write snapshot ``version`` = previous snapshot merged with ``rows``."""
        self._write(rows, version, self.read(before=version))

    def _write(self, rows: DataFrame, version: int, previous: DataFrame | None) -> None:
        rows = rows.select(*self.columns)
        both = rows if previous is None else previous.unionByName(rows)
        value_cols = [c for c in self.columns if c not in self.keys]
        merged = latest_by_key(both, self.keys, self.order, value_cols)
        merged.select(*self.columns).write.mode("overwrite").parquet(self._version_path(version))
