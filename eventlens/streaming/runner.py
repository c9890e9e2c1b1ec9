"""Running streaming queries to completion and locating their working folders.

Checkpoints and stream outputs live in the shared folder that the cluster
names in ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder. A query is started with ``availableNow``, which processes
everything that has arrived (in as many micro-batches as the source's rate
limits ask for) and stops. It runs as long as that takes, unless the caller
sets a timeout.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

#: The time of the row that ends an input: it moves the watermark past all windows and timers before it.
END_TIME = "2262-01-01 00:00:00"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large state out of the executors' heap, unless the session names another provider."""
    current = spark.conf.get(PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_CONF, ROCKSDB)


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stream state")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of job ``name``."""
    return f"{work_root(spark)}/eventlens/{name}-{uuid.uuid4().hex}"


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Start ``writer`` with ``availableNow``, wait for it to finish, and stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def with_end(stream: DataFrame, work: str) -> DataFrame:
    """``stream`` and the row that ``run_to_end`` adds when the input has ended."""
    spark = stream.sparkSession
    folder = f"{work}/end"
    spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(folder)
    return stream.unionByName(spark.readStream.schema(stream.schema).parquet(folder))


def run_to_end(writer: DataStreamWriter, stream: DataFrame, event_time: str, work: str, ended: bool) -> None:
    """Process what has arrived and, if the input has ended, close all windows and fire all timers.

    ``writer`` must read ``with_end(stream, work)``. The ending row is null but
    for its time. Rows that arrive after it are late.
    """
    run_available(writer)
    if ended:
        row = [F.lit(END_TIME if f.name == event_time else None).cast(f.dataType).alias(f.name) for f in stream.schema]
        stream.sparkSession.range(1).select(*row).write.mode("append").parquet(f"{work}/end")
        run_available(writer)
