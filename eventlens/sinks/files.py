"""File sinks that stay correct when a job or a micro-batch runs twice.

``write_batch`` writes each micro-batch into its own ``batch=<id>`` folder with
overwrite, so replaying a batch after a restart replaces its own output
instead of adding to it. ``read_batches`` reads all batch folders back as one
table. ``write_text`` writes one text line per row, optionally labelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.render import labelled


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt of it."""
    df.write.mode("overwrite").format(fmt).save(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All batches written by ``write_batch`` under ``path`` as one table."""
    return spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/batch=*").select(
        *columns
    )


def write_text(
    df: DataFrame, text: Column | str, path: str, label: str | None = None, mode: str = "overwrite"
) -> None:
    """Write one text line per row (``label> `` prefixed when a label is given)."""
    col = F.col(text) if isinstance(text, str) else text
    df.select(labelled(col, label).alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write a result table."""
    df.write.mode(mode).format(fmt).save(path)


def stream_text(
    df: DataFrame, text: Column | str, path: str, checkpoint: str, label: str | None = None
):
    """A streaming writer of one text line per row (``label> `` prefixed when labelled).

    The file sink's commit log makes the output exactly-once across restarts.
    Returns the ``DataStreamWriter``; start it with a trigger of your choice.
    """
    col = F.col(text) if isinstance(text, str) else text
    return (
        df.select(labelled(col, label).alias("value"))
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
