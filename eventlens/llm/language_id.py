"""Language identification by cross-parsing: how few pieces of a language's own text spell a new one.

For every language, a bounded sample of labelled texts gives its distinct words, in lower
case and with a blank on either side, and the suffix automaton of them. It accepts exactly
the strings that occur in the sample. To parse a word by a language is to cut off the
longest piece that the automaton accepts, again and again. Text of the same language needs
few long pieces, any other many short ones. A piece costs what it takes to name a place in
the sample, the logarithm of the sample's length, which makes samples of different lengths
comparable. The language with the least cost for all words of the text wins; of equals, the
first by name.

Words are parsed one by one, so equal words cost the same, and each worker parses the
distinct words of a batch once. Whole texts are read; nothing is shuffled but the sample.

The sample takes distinct texts, chosen by a hash of their content, until they have
``SAMPLE_CHARS`` characters for the language, ``SAMPLE_TEXTS`` of them at most; an automaton is made from no more than ``SAMPLE_CHARS`` characters of distinct words. Automata are broadcast, at about 15 MB for each language in a worker's memory, so
there may be ``MAX_LANGUAGES`` at most; more labels than that are an error.

Odd input: a text that is null or has no letter is ``und``, with score 0, and so is every
text if nothing is labelled. Texts without a label or a letter teach nothing. Digits and
ASCII punctuation separate words. Repeated rows get equal results.
"""

from __future__ import annotations

import math
import pickle
import unicodedata
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.common import table

SAMPLE_CHARS = 100_000
SAMPLE_TEXTS = 1_000
MAX_LANGUAGES = 64
UNKNOWN = "und"
#: Blanks for ASCII characters that are no letters, lower case for those that are.
_LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
GROUP_BYTES = 32_000_000


def letter_words(texts: pa.Array) -> pa.ListArray:
    """The runs of letters and non-ASCII characters of each text, A-Z in lower case; the first and last may be empty."""
    texts = pc.fill_null(texts, "")
    texts = pa.concat_arrays([texts])  # so that offsets start from 0
    data = texts.buffers()[2]
    plain = pa.py_buffer(data.to_pybytes().translate(_LETTERS) if data else b"")
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), texts.buffers()[1], plain))


class SuffixAutomaton:
    """Accepts every string that occurs in ``text``: the states reached from 0 by ``next[state << 21 | code point]``."""

    def __init__(self, text: str):
        follow: list[dict[str, int]] = [{}]
        link, longest, last = [-1], [0], 0
        for character in text:
            state = len(follow)
            follow.append({})
            longest.append(longest[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and character not in follow[at]:
                follow[at][character] = state
                at = link[at]
            if at >= 0:
                known = follow[at][character]
                if longest[known] == longest[at] + 1:
                    link[state] = known
                else:
                    twin = len(follow)
                    follow.append(dict(follow[known]))
                    longest.append(longest[at] + 1)
                    link.append(link[known])
                    while at >= 0 and follow[at].get(character) == known:
                        follow[at][character] = twin
                        at = link[at]
                    link[known] = link[state] = twin
            last = state
        #: What a piece costs: the bits that name a place in the text.
        self.price = math.log2(len(text) + 1)
        self.next = {state << 21 | ord(c): to for state, edges in enumerate(follow) for c, to in edges.items()}

    def pieces(self, word: str) -> int:
        """How many longest matches, one after the other, spell ``word``; an unknown character is one by itself."""
        follow, state, count = self.next.get, 0, 0
        for code in map(ord, word):
            to = follow(state << 21 | code)
            if to is None:
                count += state > 0
                to = follow(code, 0)
                count += to == 0
            state = to
        return count + (state > 0)


def spelled(word: str) -> str:
    """The letters of a word, composed and in lower case, with a blank wherever it has none and on either side."""
    if not word.isascii():
        word = unicodedata.normalize("NFC", word).lower()
        word = " ".join("".join(c if c.isalpha() else " " for c in word).split())
    return f" {word} " if word else ""


def _sample(labelled: DataFrame, texts: int, chars: int) -> DataFrame:
    """``lang`` and ``text`` of at most ``texts`` distinct labelled texts for each language.

    Hashes are dealt into so many slots, each of which gives its least one. Texts are taken until they have ``chars`` characters.
    """
    keyed = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]")).select(
        "lang", "text", F.xxhash64("text").alias("hash"))
    slots = keyed.groupBy("lang", F.pmod("hash", F.lit(texts)).alias("slot")).agg(
        F.min(F.struct("hash", F.length("text").cast("long").alias("chars"))).alias("least"))
    before = F.sum("least.chars").over(Window.partitionBy("lang").orderBy("slot")) - F.col("least.chars")
    picked = slots.withColumn("before", before).where(F.col("before") < chars).select("lang", "least.hash")
    return keyed.join(F.broadcast(picked), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text")


def learn(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, SuffixAutomaton]:
    """An automaton for each language of ``labelled`` (``text``, ``lang``), from a sample of at most so many texts and characters."""
    def build(sample: pd.DataFrame) -> pd.DataFrame:
        words = letter_words(pa.array(sample["text"], pa.string())).flatten().unique().to_pylist()
        text = "".join(sorted({spelled(word) for word in words}, key=lambda w: zlib.crc32(w.encode())))[:chars]
        if not text.strip():
            return pd.DataFrame({"lang": [], "automaton": []})
        return pd.DataFrame({"lang": [sample["lang"].iloc[0]], "automaton": [pickle.dumps(SuffixAutomaton(text))]})

    languages = labelled.select("lang").where(F.col("lang").isNotNull()).distinct().limit(MAX_LANGUAGES + 1).count()
    if languages > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: their automata would not fit into the workers' memory")
    built = _sample(labelled, texts, chars).groupBy("lang").applyInPandas(build, "lang string, automaton binary")
    return {row["lang"]: pickle.loads(row["automaton"]) for row in sorted(built.collect())}


def _judge(texts: pa.Array, automata: dict[str, SuffixAutomaton]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of the cheapest language, -1 if it has no letter, and how much dearer the next one is."""
    lists = letter_words(texts)
    words = lists.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    known = [spelled(word) for word in words.dictionary.to_pylist()]
    codes = words.indices.to_numpy()
    costs = np.stack([
        np.bincount(text, np.fromiter(map(a.pieces, known), np.float64, len(known))[codes], len(lists)) * a.price
        for a in automata.values()])
    best = np.argmin(costs, axis=0)
    least = np.min(costs, axis=0)
    following = np.partition(costs, 1, axis=0)[1] if len(costs) > 1 else np.full(len(lists), np.inf)
    with np.errstate(invalid="ignore"):
        score = np.where(least > 0, 1 - least / following, 0.0)
    return np.where(least > 0, best, -1), score


def identifier(spark: SparkSession, automata: dict[str, SuffixAutomaton]) -> Callable[[Column], Column]:
    """A function that gives ``lang`` and ``score`` of a text column, as a struct.

    The score tells how far the next language's cost lies above the chosen one's: 0 if
    they are equal, towards 1 the more it costs.
    """
    shared = spark.sparkContext.broadcast(automata)
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(kind)
    def identified(texts: pa.Array) -> pa.Array:
        names = pa.array([*shared.value, UNKNOWN], pa.string())
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // GROUP_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for start, end in zip(bounds, bounds[1:]):
            if shared.value and end > start:
                best[start:end], score[start:end] = _judge(texts.slice(start, end - start), shared.value)
        return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)], ["lang", "score"])

    return identified


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identifier(spark, learn(docs.where(~held_out)))(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
