"""Text-line sources.

A log arrives either as a table of numbered lines (``line_no``/``line_id`` plus
``line``) or as plain text files. Both are turned into the same two-column
shape so that every parser downstream sees one input form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Bytes; no split of a file is smaller, unless the file is.
SPLIT_UNIT = 1 << 16
MAX_BROADCAST_FILES = 100_000


def text_lines(spark: SparkSession, path: str, id_col: str = "line_no") -> DataFrame:
    """Read text files as ``(id_col, line)`` rows, one row per line.

    Lines end at ``\n`` only, so a carriage return stays part of its line, as
    the parsers expect. Line numbers follow the order of file names, then the
    position in the file: their upper part is where the line's split starts,
    in units of ``SPLIT_UNIT`` bytes over all files, and their lower part counts
    rows. They are unique but not consecutive, which is all the jobs need from
    an arrival order.
    """
    split_start = F.floor(F.col("_metadata.file_block_start") / SPLIT_UNIT)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), split_start.alias("_split"),
        F.monotonically_increasing_id().bitwiseAND(2**32 - 1).alias("_row"), F.col("value").alias("line"),
    )
    # Names and sizes only: the same list of files that planning the scan needs.
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path", "length").collect()
    starts, passed = [], 0
    for name, length in sorted(files):
        starts.append((name, passed))
        passed += length // SPLIT_UNIT + 1
    first = F.lit(0)
    if len(starts) > 1:
        lines = lines.join(spark.createDataFrame(starts, "_file string, _first long").hint(
            "broadcast" if len(starts) <= MAX_BROADCAST_FILES else "merge"), "_file")
        first = F.col("_first")
    return lines.select((F.shiftleft(first + F.col("_split"), 32) + F.col("_row")).alias(id_col), "line")


def numbered_lines(
    spark: SparkSession, path: str, id_col: str, fmt: str = "parquet"
) -> DataFrame:
    """Read numbered lines from a table (Parquet, ORC...) or from text files."""
    if fmt == "text":
        return text_lines(spark, path, id_col)
    return spark.read.format(fmt).load(path).select(
        F.col(id_col).cast("bigint"), F.col("line").cast("string")
    )


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines arriving as files in ``folder``, as a stream of ``file, line`` rows.

    This is the replayable form of a socket feed: producers drop files, the
    stream picks up each new file once, and a checkpoint records which files
    were read. Lines end at ``\\n`` only.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(
        F.input_file_name().alias("file"), F.col("value").alias("line")
    )
