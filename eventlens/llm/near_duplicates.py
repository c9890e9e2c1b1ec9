"""Near-duplicate texts: an exact similarity join on sets of five-word shingles.

Two texts link when the Jaccard similarity of their shingle sets is at least
``MIN_PERCENT`` per cent, and every text gets the least id that links reach.

All shingles have one global order, rare ones first: those found in many texts
come last, and of the others the longest come first, because unrelated texts
share only short ones, made of common words. A text whose similarity reaches
the limit shares a shingle with its partner among the first fifth of its own
in this order, so only those are shuffled, once, for one text of each group of copies. Candidate
pairs whose bit maps are too far apart are dropped. Overlaps of candidate pairs are counted
by vertical partitioning: the order is cut into fragments, each pair's
overlap is counted in every fragment apart, and the counts are summed per pair.

Not all pairs of a group of copies are compared. First every text is compared
with one leader of each shingle list it is in, the text least changed before
that shingle; components follow from those links. Then the members that a
list's leader did not reach are compared with the list's other components, so
no link between components is lost.

Odd input: texts without words, null ones included, have no shingles and link
with nothing; fewer than five words are one shingle; rows that share an id are
versions of one document and get one component; rows without an id are left
out of links and have no component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import Workspace, packed, table, unpacked
from eventlens.llm.components import connected_components

SHINGLE = 5
MIN_PERCENT = 80
#: Bytes in a shingle's words at which the global order is cut into fragments.
FRAGMENT_LENGTHS = (18, 22, 27)
#: Cells for counting common shingles; a task reports those that hold over one in ``COMMON`` of its texts.
CELL_BITS = 20
COMMON = 500
MAX_BROADCAST_IDS = 1_000_000
#: Texts whose sets a task holds at a time.
TEXTS = 500
#: Longs in the bit map of a small set; larger ones double it until it has a bit for each shingle.
BIT_WORDS = 16
FRAGMENTS = "leader long, member long, sizes long, fragment int, shingles array<long>"

_FACTOR, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
#: A random value for each byte, the same for A-Z as for a-z, and what marks the first byte of a word.
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 257, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Powers:
    """Powers of the hash's factor and of its inverse, modulo 2**64, as far as the longest text so far needs them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, length: int) -> None:
        if length > len(cls.up):
            size = 2 * length
            powers = lambda factor: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, factor, np.uint64)]))
            cls.up, cls.down = powers(_FACTOR), powers(_INVERSE)


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, longest first: eight bits of length, then 56 bits of hash.

    A shingle's hash is a polynomial in the bytes of its words, read off running sums over the whole text.
    """
    raw = np.frombuffer((text or "").encode(), np.uint8)
    space = _SPACE[raw]
    inside = ~space
    first = inside.copy()
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first[inside])
    if not len(starts):
        return np.empty(0, np.uint64)
    values = _BYTES[raw[inside]]
    values[starts] += _BYTES[256]
    Powers.reach(len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * Powers.up[:len(values)])])
    width = min(SHINGLE, len(starts))
    ends = np.append(starts[1:], len(values))[width - 1:]
    starts = starts[:len(ends)]
    mixed = (sums[ends] - sums[starts]) * Powers.down[starts]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(_FACTOR)
    mixed ^= mixed >> np.uint64(29)
    length = (255 - np.minimum(ends - starts, 255)).astype(np.uint64)
    return np.unique(length << np.uint64(56) | mixed >> np.uint64(8))


def _bits(found: np.ndarray) -> np.ndarray:
    """A bit map that each shingle of the set flips one bit of; two maps differ in no more bits than the sets in shingles.

    A map with its halves laid over each other by exclusive or is the set's map of half the length.
    """
    length = 64 * max(BIT_WORDS, 1 << (max(len(found) - 1, 0) // 64).bit_length())
    flips = np.bincount((found >> np.uint64(20) & np.uint64(length - 1)).astype(np.int64), minlength=length)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _cells(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def _common_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``cell`` and ``times`` of the cells that over one in ``COMMON`` of this task's texts fall into."""
    cells, texts, held = np.zeros(1 << CELL_BITS, np.int64), 0, []
    for batch in batches:
        for text in batch["text"]:
            held.append(_cells(shingles(text.as_py())))
            texts += 1
            if len(held) == 2000:
                cells += np.bincount(np.concatenate(held), minlength=len(cells))
                held = []
    cells += np.bincount(np.concatenate([np.empty(0, np.int64), *held]), minlength=len(cells))
    # By chance, cells hold the same number of shingles each, give or take its root.
    mean = cells.mean()
    common = np.flatnonzero(cells > mean + 6 * mean**0.5 + max(8, texts / COMMON))
    yield pa.RecordBatch.from_arrays([pa.array(common), pa.array(cells[common])], ["cell", "times"])


def _ordered(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A sorted set in the global order."""
    common = weights[_cells(found)]
    return found[np.lexsort((found, common))] if common.any() else found


def _cut(length: int) -> int:
    """How many first shingles of a set must hold one of any partner's."""
    return length - -(-length * MIN_PERCENT // 100) + 1


class _SetReader:
    """Reads texts as shingle sets in the global order, which common cells' counts define."""

    def __init__(self, common: dict[int, int]):
        self.common = common

    def _sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int | None], list[np.ndarray]]]:
        """``TEXTS`` rows at a time, with their ids and sets."""
        weights = np.zeros(1 << CELL_BITS, np.int64)
        weights[list(self.common)] = list(self.common.values())
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch.slice(start, TEXTS)
                yield part, part["doc_id"].to_pylist(), [_ordered(shingles(text.as_py()), weights) for text in part["text"]]

    def firsts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``doc_id``, ``size``, ``digest``, ``bits`` and ``firsts``, the first shingles, of each set."""
        for _, ids, sets in self._sets(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([_bits(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([s[:_cut(len(s))].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "size", "digest", "bits", "firsts"])

    def fragments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``FRAGMENTS``: the set of each text, cut where the global order is cut, with the row's ``leader`` and ``sizes``."""
        for batch, ids, sets in self._sets(batches):
            rows = [(leader, doc_id, sizes, k, part.view(np.int64))
                    for leader, doc_id, sizes, found in zip(batch["leader"].to_pylist(), ids, batch["sizes"].to_pylist(), sets)
                    for k, part in enumerate(self._pieces(found)) if len(part)]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             ["leader", "member", "sizes", "fragment", "shingles"])

    @staticmethod
    def _pieces(found: np.ndarray) -> list[np.ndarray]:
        """The set in pieces between fixed lengths of shingles, which are fixed places of the global order."""
        bounds = np.searchsorted(np.array(FRAGMENT_LENGTHS), (255 - (found >> np.uint64(56))).astype(np.int64))
        return [found[bounds == k] for k in range(len(FRAGMENT_LENGTHS) + 1)]


def _may_link(a: str, b: str) -> Column:
    """Whether two sets can still reach the limit if the shingle that they share is their first common one."""
    rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return (100 + MIN_PERCENT) * rest >= MIN_PERCENT * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _near(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose bit maps differ in no more places than sets that reach the limit may.

    The maps of such sets have equal lengths, or one is twice as long as the other and is halved first.
    """
    bits = lambda name, held: sets.select(F.col("doc_id").alias(name), F.col("bits").alias(held))
    joined = pairs.join(bits("a", "ours"), "a").join(bits("b", "theirs"), "b")
    length = F.least(F.size("ours"), F.size("theirs"))
    halved = lambda held: F.zip_with(F.slice(held, 1, length), F.slice(held, length + 1, length),
                                     lambda x, y: x.bitwiseXOR(F.coalesce(y, F.lit(0))))
    apart = F.aggregate(F.zip_with(halved("ours"), halved("theirs"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return joined.where((100 + MIN_PERCENT) * apart <= (100 - MIN_PERCENT) * F.col("sizes")).select("a", "b", "sizes").distinct()


def _verified(work: Workspace, name: str, pairs: DataFrame, texts: DataFrame, reader: _SetReader) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, and the sum ``sizes`` of their sets') whose similarity reaches the limit.

    The set of ``b`` is sent to that of ``a``, once for each pair, and each ``a`` is sent once.
    """
    few = pairs.count() <= MAX_BROADCAST_IDS

    def fragments(wanted: DataFrame) -> DataFrame:
        chosen = texts.join(F.broadcast(wanted) if few else wanted, F.col("doc_id") == F.col("wanted"))
        return chosen.select("doc_id", "text", "leader", "sizes").mapInArrow(reader.fragments, FRAGMENTS)

    members = fragments(pairs.select(F.col("b").alias("wanted"), F.col("a").alias("leader"), "sizes"))
    leaders = fragments(pairs.select(F.col("a").alias("wanted"), F.col("a").alias("leader"), F.lit(0).cast("long").alias(
        "sizes")).distinct()).select("leader", "fragment", F.col("shingles").alias("theirs"))
    # An id with several rows has several sets of fragments; the greatest overlap counts.
    partial = members.join(leaders, ["leader", "fragment"]).groupBy("leader", "member", "sizes", "fragment").agg(
        F.max(F.size(F.array_intersect("shingles", "theirs"))).alias("shared"))
    summed = partial.groupBy("leader", "member", "sizes").agg(F.sum("shared").alias("shared"))
    return work.keep(name, summed.where((100 + MIN_PERCENT) * F.col("shared") >= MIN_PERCENT * F.col("sizes")).select(
        F.col("leader").alias("a"), F.col("member").alias("b")))


def _links(work: Workspace, step: str, pairs: DataFrame, sets: DataFrame, texts: DataFrame, reader: _SetReader) -> DataFrame:
    """Links (``a``, ``b``) among the candidate pairs that connect all that are connected by any of them.

    First each text is compared with one of its candidates. Of the other pairs, only those that this has not connected are compared.
    """
    pairs = work.keep(f"{step}-pairs", _near(pairs, sets))
    one_each = work.keep(f"{step}-chosen", pairs.groupBy("b").agg(F.min(F.struct("a", "sizes")).alias("to")).select("to.a", "b", "to.sizes"))
    found = _verified(work, f"{step}-links", one_each, texts, reader)
    component = connected_components(found)
    rest = pairs.join(one_each, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        rest = rest.join(component.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    apart = F.coalesce("of_a", "a") != F.coalesce("of_b", "b")
    rest = work.keep(f"{step}-rest", rest.where(apart).select("a", "b", "sizes"))
    found = found.unionByName(_verified(work, f"{step}-more", rest, texts, reader))
    work.drop(f"{step}-pairs", f"{step}-chosen", f"{step}-rest")
    return found


def find_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``)."""
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # At most 2**CELL_BITS rows, and in practice the few cells of phrases that recur.
    cells = texts.select("text").mapInArrow(_common_cells, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times"))
    reader = _SetReader({r["cell"]: r["times"] for r in cells.collect()})

    sets = work.keep("sets", texts.mapInArrow(
        reader.firsts, "doc_id long, size int, digest binary, bits array<long>, firsts array<long>"))
    known = sets.where(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    classes = work.keep("classes", known.groupBy("digest").agg(F.min("doc_id").alias("class")))
    places = _chosen(known, classes.select("class")).select(
        F.col("doc_id").alias("class"), "size", F.posexplode("firsts").alias("place", "shingle"))
    # The one shuffle of shingles. Frequent ones come last in the order, so that few lists are long.
    own, one_list = F.struct("place", "size", "class"), Window.partitionBy("shingle")
    lists = work.keep("lists", places.select(
        "shingle", own.alias("member"), F.min(own).over(one_list).alias("leader"),
        F.min("class").over(one_list).alias("least"), F.max("class").over(one_list).alias("most"),
    ).where(F.col("least") != F.col("most")).drop("least", "most"))

    to_leader = _pairs(lists.where(_may_link("member", "leader")), "member", "leader")
    found = _links(work, "leaders", to_leader, sets, texts, reader)

    component = connected_components(found)
    of = lambda name: component.select(F.col("node").alias(f"{name}_class"), F.col("component").alias(f"{name}_component"))
    labelled = lists
    for name in ("member", "leader"):
        labelled = labelled.join(of(name), F.col(f"{name}.class") == F.col(f"{name}_class"), "left")
    labelled = work.keep("labelled", labelled.select(
        "shingle", "member", F.coalesce("member_component", "member.class").alias("component"),
        F.coalesce("leader_component", "leader.class").alias("led")))
    work.drop("lists")
    strays = labelled.where(F.col("component") != F.col("led")).select(
        "shingle", F.col("member").alias("stray"), F.col("component").alias("its"))
    apart = strays.join(labelled, "shingle").where((F.col("its") != F.col("component")) & _may_link("stray", "member"))
    more = _links(work, "strays", _pairs(apart, "stray", "member"), sets, texts, reader)
    work.drop("labelled")

    copies = known.select(F.col("doc_id").alias("a"), "digest").join(
        classes.select("digest", F.col("class").alias("b")), "digest").select("a", "b")
    links = found.unionByName(more).unionByName(copies)
    component = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "component_id"})
    return sets.join(component, "doc_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _pairs(joined: DataFrame, one: str, other: str) -> DataFrame:
    a, b = F.col(f"{one}.class"), F.col(f"{other}.class")
    return joined.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"),
                                       (F.col(f"{one}.size") + F.col(f"{other}.size")).cast("long").alias("sizes")).distinct()


def _chosen(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id is in ``ids`` (``class``)."""
    few = ids.count() <= MAX_BROADCAST_IDS
    return texts.join(F.broadcast(ids) if few else ids, F.col("doc_id") == F.col("class"), "left_semi")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the least id."""
    gone = find_groups(docs).where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias("gone")).distinct()
    return unpacked(packed(docs).join(gone, F.col("row")["doc_id"] == F.col("gone"), "left_anti"), docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the shingle set and near-duplicate group of every document."""
    return find_groups(table(spark, tables_dir, "documents"))
