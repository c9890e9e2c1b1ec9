"""Typed readers for the raw event tables.

Every table has a fixed schema: nothing is inferred from the data. Spark itself
widens narrower types and reads a missing column as nulls; ``check_schemas``
tells such files apart before they are read. Batch reads go through ``spark.read`` so Catalyst
can prune columns and push filters into the Parquet scan; stream reads go
through ``spark.readStream`` with the same schema.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)
WORD_LINES = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)
KEYED_TIME_LINES = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)
CLICK_EVENTS = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)
SENSOR_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)
INT_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)
URL_SNAPSHOT = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("click_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "behavior_lines": BEHAVIOR_LINES,
    "word_lines": WORD_LINES,
    "keyed_time_lines": KEYED_TIME_LINES,
    "click_events": CLICK_EVENTS,
    "sensor_readings": SENSOR_READINGS,
    "int_samples": INT_SAMPLES,
    "url_snapshot": URL_SNAPSHOT,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


# Tables of raw text lines, whose parsing is the CPU-heavy part of their jobs.
LINE_TABLES = {"behavior_lines", "word_lines", "keyed_time_lines"}
#: Rows that one task holds together where it has to hold them.
PART_ROWS = 500_000


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool | None = None
) -> DataFrame:
    """Read one raw table as a batch DataFrame with its fixed schema.

    With ``spread`` (by default for tables of text lines), an input that the
    scan cannot split into at least as many partitions as the cluster has cores
    (a small file with a single row group, say) is spread across all cores, so
    that parsing and the steps after it do not run in one task. Large inputs
    already scan in many splits and are left as they are.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if spread is None:
        spread = name in LINE_TABLES
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores when its scan yields fewer partitions than that.

    Rows are hash-partitioned on the first column (the table's row id), which,
    unlike a round-robin deal, needs no sort to stay deterministic on retry.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, df.columns[0])
    return df


def parts_of(table: DataFrame) -> int:
    """How many parts hold about ``PART_ROWS`` of the table's rows each; at least one for each core.

    Counting a table as it is read takes no more than the footers of its files.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // PART_ROWS))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one raw table as a streaming DataFrame with its fixed schema.

    The table may be a single Parquet file or a folder of files that keeps
    receiving new ones; in both cases the folder holding it is watched and only
    files belonging to the table are picked up.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(
        tables_dir.rstrip("/")
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files with ``schema`` as a stream."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_files(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``path`` of every file that table ``name`` has now. No file is opened."""
    return spark.read.format("binaryFile").load(table_path(tables_dir, name)).select("path")


def check_schemas(spark: SparkSession, files: Iterable[str], schema: T.StructType) -> None:
    """Raise ``ValueError`` if a Parquet file lacks a column of ``schema`` or has it with another type.

    Only the files' footers are read. Columns beyond those of ``schema`` are allowed.
    """
    def faults(path: str) -> list[str]:
        held = {field.name: field.dataType for field in spark.read.parquet(path).schema}
        return [
            f"{path}: column {field.name} is "
            + (f"{held[field.name].simpleString()}, not {field.dataType.simpleString()}" if field.name in held else "missing")
            for field in schema if held.get(field.name) != field.dataType
        ]

    with ThreadPoolExecutor(16) as pool:
        found = [fault for each in pool.map(faults, files) for fault in each]
    if found:
        raise ValueError("files without the table's schema: " + "; ".join(found))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
