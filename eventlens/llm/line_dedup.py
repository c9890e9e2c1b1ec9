"""Line de-duplication: delete passages that repeat an earlier one, by winnowing over line hashes.

A text is the sequence of its lines that hold a word. A passage is a run of whole lines with
``PASSAGE_WORDS`` words or more. The shortest passage that starts at a line is a window, and so is the
shortest that ends at one. The least line hash in a window (the last of equals) is its fingerprint. Two texts that
share a passage share a window inside it, and so its fingerprint: none is missed.

Winnowing keeps these minima only, a few for every text. Those found at several places are
joined back to the windows that they stand for. All other windows occur once and drop out before any of
their lines is compared. Of equal windows the first place, by document id and line, stays, and each
later one is deleted. A match grows both ways with the next windows that start or end in it, each compared
with its own first place. So a passage is cut as far as any earlier text has it, even if
several texts have parts of it.

First places are minima that Spark pre-aggregates: a passage found in a third of all texts
is never compared pair by pair.

Odd input: null and empty texts have no lines and stay as they are; white space
around a line does not count; a text that repeats itself keeps its first run, and
a window that overlaps its own first place stays; rows equal in id and text are one document
and get the same result. Texts that lose passages lose their blank lines too. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import Workspace, packed, table, unpacked

PASSAGE_WORDS = 50


def word_lines(text: Column) -> Column:
    """The lines that hold a word, without the white space around them."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line, F.lit(" \t\r\f\v"))), lambda line: line != "")


def _windows(docs: DataFrame) -> DataFrame:
    """Every window: ``place`` of its first line, ``size`` in lines, ``fingerprint`` with its own place ``minimum``, and ``window``, a hash of its lines."""
    described = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(
        word_lines(F.col("text")), lambda line: F.struct(
            F.xxhash64(line).alias("h"), F.regexp_count(line, F.lit(r"[^ \t-\r]+")).alias("n"))).alias("lines"))
    once = described.where(F.size("lines") > 0).groupBy("doc_id", "text_hash").agg(F.first("lines").alias("lines"))
    lines = once.select("doc_id", "text_hash", F.posexplode("lines").alias("at", "line")).select(
        "doc_id", "text_hash", "at", "line.*")
    document = Window.partitionBy("doc_id", "text_hash")
    counted = lines.withColumn("upto", F.sum("n").over(document.orderBy("at"))).withColumn("before", F.col("upto") - F.col("n"))

    def window(frame: Window) -> Column:
        return F.struct(F.sum("n").over(frame).alias("words"), F.min("at").over(frame).alias("start"),
                        F.min(F.struct("h", (-F.col("at")).alias("turned"))).over(frame).alias("least"), F.collect_list("h").over(frame).alias("hashes"))

    onward = window(document.orderBy("before").rangeBetween(0, PASSAGE_WORDS - 1))
    back = window(document.orderBy("upto").rangeBetween(1 - PASSAGE_WORDS, 0))
    both = counted.select("doc_id", "text_hash", "n", onward.alias("onward"), back.alias("back"))
    # A window back that would be too short without its last line is also the window onward from its first one.
    again = F.col("back.words") - F.col("n") < PASSAGE_WORDS
    found = both.select("doc_id", "text_hash", F.explode(F.array("onward", F.when(~again, F.col("back")))).alias("w"))
    place = lambda line: F.struct("doc_id", "text_hash", line.alias("line"))
    return found.where(F.col("w.words") >= PASSAGE_WORDS).select(
        place(F.col("w.start")).alias("place"), F.size("w.hashes").alias("size"), F.col("w.least.h").alias("fingerprint"),
        place(-F.col("w.least.turned")).alias("minimum"), F.xxhash64("w.hashes").alias("window"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``lines``: the numbers, from 0, of the lines that repeat an earlier passage.

    Lines count as in ``word_lines``. Only documents that have such lines are returned.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    windows = work.keep("windows", _windows(docs))
    met_again = windows.groupBy("fingerprint").agg(F.min("minimum").alias("first"), F.max("minimum").alias("last")).where(
        F.col("first") != F.col("last")).select("fingerprint")
    matches = work.keep("matches", windows.join(met_again, "fingerprint").select("fingerprint", "window", "place", "size"))
    work.drop("windows")
    firsts = matches.groupBy("fingerprint", "window").agg(F.min("place").alias("first"), F.max("place").alias("last")).where(
        F.col("first") != F.col("last")).drop("last")
    own = F.col("place.doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("place.text_hash") == F.col("first.text_hash"))
    later = matches.join(firsts, ["fingerprint", "window"]).where(
        F.when(own, F.col("place.line") - F.col("first.line") >= F.col("size")).otherwise(F.lit(True)))
    runs = later.groupBy("place.doc_id", "place.text_hash", "place.line").agg(F.max("size").alias("size"))
    found = runs.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list(
        F.sequence(F.col("line"), F.col("line") + F.col("size") - 1)))).alias("lines"))
    found = work.keep("found", found)
    work.drop("matches")
    return found


def _shortened(docs: DataFrame) -> DataFrame:
    """Packed rows with ``text`` as it is after the deletion, and ``removed``, the number of lines deleted."""
    runs = repeated_runs(docs).withColumnsRenamed({"doc_id": "run_id", "text_hash": "run_hash"})
    # Runs grow with the texts, so they are merged at every size and not broadcast while they are few.
    joined = packed(docs).join(runs.hint("merge"), F.col("row")["doc_id"].eqNullSafe(F.col("run_id"))
                               & (F.xxhash64(F.col("row")["text"]) == F.col("run_hash")), "left")
    held = joined.withColumn("held", F.when(F.col("lines").isNotNull(), word_lines(F.col("row")["text"])))
    left = F.array_except(F.sequence(F.lit(0), F.size("held") - 1), F.col("lines"))
    return held.select(
        "row", F.coalesce(F.size("lines"), F.lit(0)).alias("removed"),
        F.when(F.col("lines").isNull(), F.col("row")["text"]).otherwise(
            F.array_join(F.transform(left, lambda i: F.get("held", i)), "\n")).alias("text"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without passages that an earlier document, or an earlier place, has.

    Documents of which nothing is left go. ``n_chars``, where there is one, follows the new text.
    """
    short = _shortened(docs).where((F.col("removed") == 0) | (F.col("text") != ""))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("removed") == 0, F.col("row")["n_chars"]).otherwise(F.length("text").cast(kind))
    return unpacked(short, docs.columns, **changed).select(docs.columns)


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that is left of it and the number of lines deleted."""
    short = _shortened(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return short.select(F.col("row")["doc_id"].alias("doc_id"), "text", F.col("removed").cast("long").alias("n_removed_lines"))
