"""Source divergence audit: how far the word use of a language's sources lies apart, and by which terms.

Terms are runs of letters and non-ASCII characters, A-Z in lower case. A language keeps
those found in at least ``MIN_DOCUMENTS`` of its texts. Each source then gives a term the
probability ``p = 1 + floor(SCALE * (count + 1) / (N + V))``, in whole parts of ``SCALE``,
where ``N`` is the source's number of kept terms, repeats included, and ``V`` how many
different ones the language keeps. Two probabilities differ by ``floor((p - q)**2 / q)``.

The counts of every source are held as hash-consed segment trees over term ids: a node is
known by its two halves, and equal subtrees, of one source or of many, are one node. A language's
terms are dealt into blocks of about ``TREE_TERMS``, so a block's results, one for each pair of sources, are few
beside its terms however many partitions a shuffle has. Within a block, ids follow
frequency, so that sources share most of their nodes; a tree has up to ``TREE_TERMS`` ids. Two trees are compared by
walking both at once from the top. Pairs of nodes met more than once on a level are walked
once and count several times, so that in the end each pair of counts is priced once.

One pass over the texts counts terms, in batches and then by Spark. Terms are shuffled with
their counts, never texts. A task holds the counts of one block, for all
sources. Sources are compared pairwise, so time and result grow with their number squared.

Odd input: null ``text``, ``lang`` and ``source`` count as empty strings, which are a
language and a source like any other. A source without kept terms is compared like all others; if
its language keeps no term at all, every difference is 0. A single source has no pairs.
Numbers are exact whatever their size. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import settled, table
from eventlens.llm.language_id import letter_words

MIN_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200
TREE_TERMS = 16_384
#: Texts of about so many bytes are counted together.
GROUP_BYTES = 8_000_000
COUNTS = "lang string, source string, term string, n bigint, texts bigint"
DIFFERENCES = "lang string, source string, part string, item string, value bigint"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``COUNTS`` of each group of texts (``lang``, ``source``, ``text``), with a row without a term for every source in it."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // GROUP_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            part = batch.slice(start, end - start)
            langs, sources = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            lists = letter_words(part["text"])
            # Number 0 is no term: every text has it once.
            words = pa.concat_arrays([pa.array([""]), lists.flatten()]).dictionary_encode()
            width, codes = len(words.dictionary), words.indices.to_numpy()[1:].astype(np.int64)
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            in_text, times = np.unique(np.concatenate([text * width + codes, np.arange(len(lists)) * width]), return_counts=True)
            found, place = np.unique(group[in_text // width] * width + in_text % width, return_inverse=True)
            lang, source = np.divmod(found // width, len(sources.dictionary))
            term, is_term = found % width, found % width > 0
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                words.dictionary.take(pa.array(term, mask=~is_term)),
                pa.array(np.bincount(place, times).astype(np.int64) * is_term), pa.array(np.bincount(place) * is_term)],
                ["lang", "source", "term", "n", "texts"])


class CountTrees:
    """Segment trees over the rows of ``counts``, with equal subtrees held once.

    A tree's root is its row's place in ``roots``. ``halves`` has for each level, from the
    top, the left and the right child of every node; ``leaves`` are the different counts.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        self.places = nodes = nodes.reshape(padded.shape)
        self.halves = []
        while nodes.shape[1] > 1:
            span = int(nodes.max()) + 1
            pairs, nodes = np.unique(nodes[:, ::2] * span + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.halves.insert(0, np.divmod(pairs, span))
        self.roots = nodes[:, 0]

    def leaf_pairs(self, one: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of leaves at equal places of two trees, and how many places have each."""
        x, y, times = self.roots[[one]], self.roots[[other]], np.ones(1, np.int64)
        for left, right in self.halves:
            below, span = np.concatenate([left[x], right[x]]), int(max(left.max(), right.max())) + 1
            pairs, place = np.unique(below * span + np.concatenate([left[y], right[y]]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, times])).astype(np.int64)
            x, y = np.divmod(pairs, span)
        real = self.leaves[x] >= 0  # the places that fill up the last level hold -1
        return x[real], y[real], times[real]


def probabilities(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """``p`` of each count, in parts of ``SCALE``; computed in integers of any size."""
    return np.array([1 + SCALE * (int(count) + 1) // (total + kept) for count in counts], np.int64)


def _compared(key: tuple, rows: pa.Table) -> pa.Table:
    """``DIFFERENCES`` in one block of a language's terms.

    Rows with ``kept`` name the language's sources and their totals; those with a term have a source's count of it.
    """
    lang = key[0].as_py()
    members = rows.filter(pc.is_valid(rows["kept"])).sort_by("source")
    counts = rows.filter(pc.is_valid(rows["term"]))
    names, totals = members["source"].to_pylist(), members["total"].to_pylist()
    kept, size = members["kept"][0].as_py(), len(members)
    source = np.searchsorted(np.array(names, object), counts["source"].to_numpy()) if len(counts) else np.zeros(0, np.int64)
    terms = counts["term"].combine_chunks().dictionary_encode()
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    n, term = counts["n"].to_numpy(), terms.indices.to_numpy()
    alphabetic = pc.rank(terms.dictionary).to_numpy().astype(np.int64)
    overall = np.zeros(len(terms.dictionary), np.int64)
    np.add.at(overall, term, n)
    numbered = np.empty(len(overall), np.int64)
    by_frequency = np.lexsort((alphabetic, -overall))
    numbered[by_frequency] = np.arange(len(overall))
    order = np.argsort(numbered[term], kind="stable")
    source, term, n = source[order], numbered[term[order]], n[order]

    sums = np.zeros((size, size), np.int64)
    top: list[list[tuple[int, int, int]]] = [[] for _ in names]
    for first in range(0, len(overall), TREE_TERMS):
        rows_here = slice(*np.searchsorted(term, [first, first + TREE_TERMS]))
        here = by_frequency[first:first + TREE_TERMS]
        matrix = np.zeros((size + 1, len(here)), np.int64)
        matrix[source[rows_here], term[rows_here] - first] = n[rows_here]
        matrix[size] = overall[here]  # the language itself
        trees = CountTrees(matrix)
        p = [probabilities(trees.leaves, total, kept) for total in [*totals, sum(totals)]]
        for one in range(size):
            for other in range(one):
                x, y, times = trees.leaf_pairs(one, other)
                px, py = p[one][x], p[other][y]
                apart = (px - py) ** 2
                sums[one, other] += (apart // py * times).sum()
                sums[other, one] += (apart // px * times).sum()
            used = np.flatnonzero(matrix[one])
            px, q = p[one][trees.places[one, used]], p[size][trees.places[size, used]]
            over = px > q
            value, place = (px[over] - q[over]) ** 2 // q[over], here[used[over]]
            best = np.lexsort((alphabetic[place], -value))[:TOP_TERMS]
            top[one] += zip((-value[best]).tolist(), alphabetic[place[best]].tolist(), place[best].tolist())
    out = []
    for one, name in enumerate(names):
        out += [(lang, name, "pair", names[other], int(sums[one, other])) for other in range(size) if other != one]
        out += [(lang, name, "term", terms.dictionary[place].as_py(), -value) for value, _, place in sorted(top[one])[:TOP_TERMS]]
    columns = list(zip(*out)) or [[]] * 5
    kinds = [pa.string()] * 4 + [pa.int64()]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["lang", "source", "part", "item", "value"])


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, is_first`` of the terms that each language keeps, and a row without a term for every source.

    ``is_first`` is 1 in one row of each term.
    """
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = plain.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    one_term = Window.partitionBy("lang", "term")
    marked = counts.select(
        "lang", "source", "term", "n", F.sum("texts").over(one_term).alias("texts"),
        (F.row_number().over(one_term.orderBy("source")) == 1).cast("int").alias("is_first"))
    return marked.where(F.col("term").isNull() | (F.col("texts") >= MIN_DOCUMENTS)).drop("texts")


def block_differences(docs: DataFrame) -> DataFrame:
    """``DIFFERENCES`` of each block of terms by itself."""
    kept = settled(kept_terms(docs))  # read three times
    language = Window.partitionBy("lang")
    members = kept.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("term").isNotNull(), F.col("is_first"))).alias("firsts")).select(
        "lang", "source", "total", F.coalesce(F.sum("firsts").over(language), F.lit(0)).alias("kept")).withColumn(
        "blocks", F.greatest(F.ceil(F.col("kept") / TREE_TERMS), F.lit(1)))
    everywhere = members.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    # One row for each language.
    blocks = members.groupBy("lang").agg(F.max("blocks").alias("blocks"))
    terms = kept.where(F.col("term").isNotNull()).join(F.broadcast(blocks), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "source", "term", "n")
    return terms.unionByName(everywhere, allowMissingColumns=True).groupBy("lang", "block").applyInArrow(_compared, DIFFERENCES)


def source_differences(docs: DataFrame) -> DataFrame:
    """How each source of ``docs`` (``text``, ``lang``, ``source``) differs from the others of its language, and in what.

    Output: ``DIFFERENCES`` with ``rank``. Part ``pair`` has every other source as ``item``, with the
    sum over all kept terms. Part ``term`` has the ``TOP_TERMS`` terms that the source uses more than its
    language does, by how much. Greater values rank first, ties by ``item``.
    """
    # A term is in one block, so its sum is its value.
    summed = block_differences(docs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The differences of all sources in the documents table."""
    return source_differences(table(spark, tables_dir, "documents")).select("lang", "source", "part", "item", "value", "rank")
