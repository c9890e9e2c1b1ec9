"""Word-count jobs over text lines (``word_lines``: ``line_id, line``).

Lines split into words at single U+0020 spaces the way Java's ``String.split``
does: case, punctuation and Unicode form are kept, consecutive spaces give
empty words, and the empty line gives one empty word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.render import labelled, pair_text
from eventlens.functions.text import space_words
from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, running_aggregates
from eventlens.sources.tables import read_table


def tokenize(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per word: ``id_col, pos`` (0-based position in the line), ``word``."""
    return lines.select(id_col, F.posexplode(space_words(F.col("line"))).alias("pos", "word"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every text line with their positions."""
    return tokenize(read_table(spark, tables_dir, "word_lines"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all lines, repeated lines counted each time."""
    return count_words(tokenize_lines(spark, tables_dir))


def count_words(words: DataFrame) -> DataFrame:
    """``word, n`` totals; works on batch and (in update or complete mode) streaming frames."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """The count so far of each word at every occurrence, in ``(line_id, pos)`` order.

    This is what a rolling per-word reduce prints. A frequent word is spread
    over order-range buckets rather than processed in one task.
    """
    return running_counts(tokenize_lines(spark, tables_dir), bucket_rows)


def running_counts(
    words: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, bounds_from: DataFrame | None = None
) -> DataFrame:
    """Add ``n``, the running occurrence count of each word, to tokenized words."""
    counted = running_aggregates(
        words, ["line_id", "pos"], {"n": ("count", "pos")}, ["word"], bucket_rows=bucket_rows,
        bounds_from=bounds_from,
    )
    return counted.select("line_id", "pos", "word", "n")


def word_count_from_file(
    spark: SparkSession, tables_dir: str, label: str | None = None
) -> DataFrame:
    """Running word counts rendered as ``(word,n)`` lines, optionally prefixed ``label> ``."""
    counts = running_word_count(spark, tables_dir)
    return counts.withColumn("text", labelled(pair_text(F.col("word"), F.col("n")), label))
