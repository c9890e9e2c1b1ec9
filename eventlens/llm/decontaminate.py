"""Benchmark decontamination: find and remove benchmark passages in training texts.

Texts and benchmark items are reduced to words: runs of ASCII letters, digits
and all non-ASCII characters, with A-Z in lower case. Every ten consecutive
words of an item are a window; an item with fewer words is one window. The
windows' hashes are broadcast as a hash set. Every word window of every text is
looked up in it inside the scan, and hits are verified word by word. Only one
row for each text and its hits are shuffled, never texts or their windows.

The set is broadcast only if it has at most ``MAX_BROADCAST_WINDOWS`` windows; a
larger benchmark is joined by a shuffle, with the same result.

Odd input: null and empty texts have no words and no hits; null and empty items
have no window; items with equal text are all reported; repeated rows give
repeated results. Texts that share an id are judged each by itself. An empty
table or benchmark gives no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import packed, settled, table, unpacked, words_of

WINDOW = 10
#: About 500 MB of hashes, words and item ids.
MAX_BROADCAST_WINDOWS = 2_000_000
#: All ASCII characters but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word with what stands before it, in a text whose case is as written.
PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    return words_of(F.translate(text, _UPPER, _LOWER), SEPARATORS)


def _window_hash(words: Column, start: Column, size: Column) -> Column:
    """Hash of the ``size`` words from ``start``, counted from 0."""
    return F.xxhash64(*[F.when(size > k, F.get(words, start + k)) for k in range(WINDOW)])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``hash``, ``size``, ``gram`` and ``items`` of each distinct window of ``benchmark`` (``item_id``, ``text``)."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    grams = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set("item_id").alias("items")).select(
        _window_hash(F.col("gram"), F.lit(0), F.size("gram")).alias("hash"), F.size("gram").alias("size"), "gram", "items")


def scan(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each text of ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``, ``text_hash``, ``n_words``, ``copies`` (rows with this
    id and text), ``hit`` (numbers of the words inside benchmark windows, from
    0) and ``items`` (ids of the items those windows belong to).
    """
    windows = settled(benchmark_windows(benchmark))
    sizes = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}  # at most WINDOW rows
    wanted = windows.withColumnsRenamed({"size": "gram_size"})
    if sum(sizes.values()) <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("words"))
    shortest = min(sizes, default=WINDOW)
    # Start -1 stands for the text itself, so that texts without hits stay.
    places = texts.select("*", F.size("words").alias("n_words"),
                          F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - shortest, F.lit(-1)))).alias("start"))
    if set(sizes) <= {WINDOW}:
        places = places.withColumn("size", F.lit(WINDOW))
    else:
        places = places.withColumn("size", F.explode(F.array(*map(F.lit, sorted(sizes))))).where(
            F.when(F.col("start") < 0, F.col("size") == shortest).otherwise(
                F.col("start") + F.col("size") <= F.col("n_words")))
    looked_up = places.withColumn("hash", _window_hash(F.col("words"), F.col("start"), F.col("size"))).join(
        wanted, "hash", "left")
    same = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("size")) == F.col("gram")
    verified = looked_up.select(
        "doc_id", "text_hash", "n_words", "start", "size", "items",
        ((F.col("start") >= 0) & F.col("gram").isNotNull() & same).alias("is_hit")).where(
        F.col("is_hit") | (F.col("start") < 0))
    found = verified.groupBy("doc_id", "text_hash").agg(
        F.first("n_words").alias("n_words"), F.count_if(F.col("start") < 0).alias("copies"),
        F.collect_set(F.when(F.col("is_hit"), F.struct("start", "size"))).alias("spans"),
        F.collect_set(F.when(F.col("is_hit"), F.col("items"))).alias("items"))
    return found.select("doc_id", "text_hash", "n_words", "copies",
                        F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(
                            s["start"], s["start"] + s["size"] - 1)))).alias("hit"),
                        F.array_distinct(F.flatten("items")).alias("items"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """``docs`` without the texts that hold benchmark passages, or with those passages cut out (``remove="spans"``).

    A text from which spans are cut loses the words of the passages and what
    stands before each; ``n_chars``, where there is one, follows the new text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    dirty = scan(docs, benchmark).where(F.size("hit") > 0).select(
        F.col("doc_id").alias("dirty_id"), F.col("text_hash").alias("dirty_hash"), "hit")
    rows = packed(docs)
    match = (F.col("row")["doc_id"].eqNullSafe(F.col("dirty_id"))
             & (F.xxhash64(F.col("row")["text"]) == F.col("dirty_hash")))
    if remove == "documents":
        return unpacked(rows.join(dirty, match, "left_anti"), docs.columns)
    joined = rows.join(dirty, match, "left")
    pieces = F.regexp_extract_all(F.col("row")["text"], F.lit(PIECE), F.lit(0))
    cut = joined.withColumn("pieces", F.when(F.col("hit").isNotNull(), pieces)).withColumn("text", F.when(
        F.col("hit").isNull(), F.col("row")["text"]).otherwise(F.concat(
            F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), F.col("hit")),
                                     lambda i: F.get("pieces", i)), ""),
            F.regexp_extract(F.col("row")["text"], r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z", 0))))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("hit").isNull(), F.col("row")["n_chars"]).otherwise(F.length("text").cast(kind))
    return unpacked(cut, docs.columns, **changed).select(docs.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark windows, and the digest of the items they come from."""
    found = scan(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return each.select("doc_id", F.col("n_words").cast("long"), F.size("hit").cast("long").alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                       (F.size("hit") > 0).alias("contaminated"))
