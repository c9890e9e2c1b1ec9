"""Periodic runs of words: passages that repeat themselves over and over.

A run is a stretch of a text's words in which words ``period`` apart are equal, for
the smallest such period, that no neighbouring word extends. It counts from
``MIN_WORDS`` words and ``MIN_PERIODS`` periods on.

Runs are found by block convolution. Each scale has blocks of ``size`` words, 8 and
then twice as many each time, and looks for periods below ``2 * size``. A run with such
a period holds a whole block together with its copy one period on. So for every block,
the sum of squared differences between its words' numbers and those at each distance is
computed, for all distances at once, by a number-theoretic transform in exact integers.
Where the sum is zero, the distance may be a period, and the match is extended both
ways. Distances that are multiples of the period extend to the same stretch, so the
smallest one stays. A block in which some word does not come back within ``2 * size``
words can have no copy there and is left out before the transform.

Sums are computed modulo a prime and extensions are found by hashes, so either can take
unequal words for equal. Every run is compared word by word before it is returned; if one
fails, the search is repeated with another hash.

A batch of texts is one sequence of words, numbered apart for every text. Time grows with
``n * log(n) ** 2`` even for a text of a single word repeated ``n`` times.

Odd input: null and empty texts have no words and no runs; repeated rows give repeated
results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.common import packed, unpacked

MIN_WORDS = 24
MIN_PERIODS = 3
FIRST_BLOCK = 8
#: A prime with a root of unity for every transform of up to 2**23 numbers, and its generator.
PRIME, GENERATOR = 998_244_353, 3
#: Texts of about so many bytes, or a single one that is longer, are searched together.
GROUP_BYTES = 16_000_000
#: Numbers in one round of transforms.
ROUND = 1 << 21
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of the root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    return _powers(pow(root, -1, PRIME) if inverse else root, half, PRIME)


def _powers(base: int, count: int, modulus: int) -> np.ndarray:
    out = np.ones(count, np.int64)
    done = 1
    while done < count:
        out[done:2 * done] = out[:done][:count - done] * pow(base, done, modulus) % modulus
        done *= 2
    return out


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of every row, in bit-reversed order."""
    width = rows.shape[1]
    half = width // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME * _roots(half, False) % PRIME], axis=2).reshape(len(rows), width)
        half //= 2
    return rows


def _restore(rows: np.ndarray) -> np.ndarray:
    """The numbers whose transform, in bit-reversed order, each row is."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], axis=2).reshape(len(rows), width)
        half *= 2
    return rows * pow(width, -1, PRIME) % PRIME


def _block_copies(numbers: np.ndarray, starts: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Block starts and distances, from ``nearest`` to ``2 * size - 1``, at which the squared differences sum to zero."""
    distances = 2 * size - nearest
    width = 1 << (distances + size - 2).bit_length()
    found = []
    padded = np.concatenate([numbers, np.zeros(3 * size, np.int64)])
    for at in range(0, len(starts), max(1, ROUND // width)):
        first = starts[at:at + max(1, ROUND // width)]
        block = padded[first[:, None] + np.arange(size)]
        window = padded[first[:, None] + nearest + np.arange(distances + size - 1)]
        turned = np.zeros((len(first), width), np.int64)
        turned[:, -np.arange(size) % width] = block
        wide = np.zeros((len(first), width), np.int64)
        wide[:, :window.shape[1]] = window
        products = _restore(_transform(turned) * _transform(wide) % PRIME)[:, :distances]
        squares = np.cumsum(np.pad(window * window % PRIME, ((0, 0), (1, 0))), axis=1)
        sums = (block * block % PRIME).sum(axis=1)[:, None] + squares[:, size:] - squares[:, :-size] - 2 * products
        row, distance = np.nonzero(sums % PRIME == 0)
        found.append((first[row], distance + nearest))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (starts[:0], starts[:0])


def _stretcher(numbers: np.ndarray, base: int) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that gives start and length of the longest stretch around a place whose words ``distance`` apart have equal hashes."""
    prime, n = 2**31 - 1, len(numbers)
    powers = _powers(base, n + 1, prime)
    sums = np.concatenate([[0], np.cumsum(numbers % prime * powers[:n] % prime)]) % prime

    def hashed(first: np.ndarray, count: int) -> np.ndarray:
        return (sums[np.clip(first + count, 0, n)] - sums[np.clip(first, 0, n)]) % prime

    def stretches(at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = powers[distance]
        alike = lambda first, count: hashed(first, count) * shift % prime == hashed(first + distance, count)
        onward, back = np.zeros_like(at), np.zeros_like(at)
        for step in (1 << k for k in range(n.bit_length() - 1, -1, -1)):
            onward += step * ((at + onward + distance + step <= n) & alike(at + onward, step))
            back += step * ((at - back >= step) & alike(at - back - step, step))
        return at - back, back + onward + distance

    return stretches


def word_runs(numbers: np.ndarray, comes_back: np.ndarray, base: int = 1_000_003) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a sequence of numbered words.

    ``comes_back`` is each word's distance to its next occurrence, or a number beyond the sequence's length.
    """
    size, runs, stretches = FIRST_BLOCK, {}, None
    farthest = comes_back[:len(numbers) // size * size].reshape(-1, size).max(axis=1, initial=0)
    reach = np.zeros(len(numbers), np.int64)  # how far the runs go that began at a place or before it
    while len(farthest):
        starts = np.flatnonzero(farthest < 2 * size) * size
        # Any copy of a block that is found inside a run of shorter period belongs to that run.
        starts = starts[starts + 3 * size > reach[starts]]
        if len(starts):
            stretches = stretches or _stretcher(numbers, base)
            at, distance = _block_copies(numbers, starts, size, 1 if size == FIRST_BLOCK else size)
            start, length = stretches(at, distance)
            keep = length >= np.maximum(MIN_WORDS, MIN_PERIODS * distance)
            for stretch in set(zip(start[keep].tolist(), length[keep].tolist(), distance[keep].tolist())):
                runs[stretch[:2]] = min(stretch[2], runs.get(stretch[:2], stretch[2]))
            np.maximum.at(reach, start[keep], start[keep] + length[keep])
            reach = np.maximum.accumulate(reach)
        farthest = farthest[:len(farthest) // 2 * 2].reshape(-1, 2).max(axis=1, initial=0)
        size *= 2
    if all(np.array_equal(numbers[s:s + n - period], numbers[s + period:s + n]) for (s, n), period in runs.items()):
        return sorted(((s, n, period) for (s, n), period in runs.items()), key=lambda run: (run[0], run[2]))
    return word_runs(numbers, comes_back, base + 2)


def _numbered(words: pa.Array, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word, equal for equal words of one text only, and the distance to its next occurrence."""
    n = len(words)
    codes = words.dictionary_encode()
    keys = text * (len(codes.dictionary) + 1) + codes.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    is_new = np.diff(keys[order], prepend=-1) != 0
    numbers, comes_back = np.empty(n, np.int64), np.full(n, 2 * n + 2 * FIRST_BLOCK, np.int64)
    numbers[order] = np.cumsum(is_new)
    again = ~is_new[1:]
    comes_back[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return numbers, comes_back


def _search(texts: pa.Array) -> tuple[list, pa.Array]:
    """The runs of each text, and the texts with one period of each run."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = lists.offsets.to_numpy().astype(np.int64)
    words, ends = lists.values.slice(ends[0], ends[-1] - ends[0]), ends - ends[0]
    text = np.repeat(np.arange(len(lists)), np.diff(ends))
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at either end leaves an empty word
    words, text = words.filter(pa.array(filled)), text[filled]
    first = np.searchsorted(text, np.arange(len(lists) + 1))
    runs: list[list] = [[] for _ in range(len(lists))]
    change = np.zeros(len(words) + 1, np.int64)
    if len(words):
        for start, length, period in word_runs(*_numbered(words, text)):
            runs[text[start]].append({"start": start - int(first[text[start]]), "length": length, "period": period})
            change[start + period] += 1
            change[start + length] -= 1
    kept = np.cumsum(change)[:-1] == 0
    counts = np.bincount(text[kept], minlength=len(lists))
    left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), words.filter(pa.array(kept)))
    return runs, pc.binary_join(left, " ")


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with ``runs`` and ``collapsed`` in place of ``text``, its last column."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // GROUP_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for start, end in zip(bounds, bounds[1:]):
            runs, collapsed = _search(texts.slice(start, end - start))
            others = batch.slice(start, end - start).columns[:-1]
            yield pa.RecordBatch.from_arrays([*others, pa.array(runs, ARROW_RUNS), collapsed],
                                             [*batch.schema.names[:-1], "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of ``text``.

    ``runs`` has a text's runs by start and then period; words count from 0.
    ``collapsed`` is the text without the words that follow a run's first period, joined by blanks.
    """
    kept = [c for c in docs.columns if c != "text"]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("runs", T.ArrayType(RUN)),
                           T.StructField("collapsed", T.StringType())])
    return docs.select(*[docs[f"`{c}`"] for c in kept], "text").mapInArrow(_find, schema)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (``text``) with one period of each run left in the texts that have runs. Other texts stay as they are."""
    found = periodic_runs(packed(docs).withColumn("text", F.col("row.text")))
    text = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("row.text"))
    return unpacked(found, docs.columns, text=text).select(docs.columns)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equals the first, then the one with the smallest period. Null if there is none."""
    def order(one: Column, other: Column) -> Column:
        more = one["length"] * other["period"] - other["length"] * one["period"]
        return F.when(more != 0, -F.signum(more.cast("double"))).when(
            one["start"] != other["start"], F.signum((one["start"] - other["start"]).cast("double"))).otherwise(
            F.signum((one["period"] - other["period"]).cast("double"))).cast("int")
    return F.get(F.array_sort(runs, order), 0)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (``doc_id``, ``text``): its runs, the strongest of them, and digests of all runs and of what is left."""
    ranked = periodic_runs(docs.select("doc_id", "text")).withColumn("top", strongest_run(F.col("runs")))
    line = lambda r: F.concat(F.concat_ws(",", *[r[name].cast("string") for name in RUN.names]), F.lit("\n"))
    return ranked.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
