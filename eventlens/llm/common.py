"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[ \t-\r]+"
#: Whether Spark deletes a query's shuffle files when it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``, a path in any store that Spark reads."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), lambda held: body(held))[0]


def words_of(text: Column, separators: str = SPACES) -> Column:
    """The words between ``separators``; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the whole cluster shares: the session's ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder that the whole cluster shares")
    return folder


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the cluster's shared folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


class Workspace:
    """Intermediate tables of one run, written as Parquet to a new folder in the shared one and deleted after their last use."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, posixpath.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` computed now and kept under ``name``, which this run has not used yet. Its shuffle files go."""
        path = posixpath.join(self.folder, name)
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that nothing will read any more."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.folder, name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def packed(df: DataFrame) -> DataFrame:
    """Each row of ``df`` as one struct column ``row``, so that no input column can clash with a working one."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"))


def unpacked(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The packed ``columns`` again, with ``added`` ones after them or in place of those of the same name."""
    kept = [F.col("row").getField(c).alias(c) for c in columns if c not in added]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])
