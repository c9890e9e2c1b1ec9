"""BPE encoding and decoding of whole texts, with an index of pair occurrences.

The merges of a byte-pair vocabulary apply inside pieces between white space,
so every batch of texts needs each new piece encoded only once. All new pieces
of a batch are laid out in one row of symbols, and an index maps each pair of
neighbouring symbols to all its positions. The pairs that have a merge rank are
taken in ascending order: all their positions are merged, and the lists of the
pairs to the left and right are updated, which may activate further ranks.
Encoded pieces stay in a bounded cache of the worker.

Supported are vocabularies of the ``tokenizers`` library with word ends: the
text in composed form (NFC) and lower case, white space dropped, bytes written
as printable characters. Other definitions are refused.

Odd input: a null text counts as empty and has no ids; special strings in a
text become their own ids, as the library does by default; unknown ids in
decoding are an error.
"""

from __future__ import annotations

import heapq
import json
import os
import posixpath
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import packed, table, unpacked
from eventlens.llm.token_counts import read_definition

#: Encoded pieces that a worker keeps before it starts afresh.
MAX_CACHED = 300_000
#: Bytes of text that are split into pieces at a time.
SPLIT_BYTES = 8_000_000


def _byte_characters() -> list[str]:
    """The printable character for each byte: itself where Latin-1 prints it, else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerger:
    """Encodes pieces of text by a byte-pair vocabulary, many at a time."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, steps = parts["model"], parts["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in parts["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or kinds != ["NFC", "Replace", "Lowercase"] or parts["decoder"]:
            raise ValueError("not a lower-case byte-pair vocabulary with word ends")
        vocab: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.split = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.suffix: str = model["end_of_word_suffix"]
        characters = _byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + self.suffix] for c in characters], np.int64)
        names = {i: t for t, i in (vocab | self.special).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())

    def _words(self, piece: str) -> list[str | int]:
        """The words of a piece, and the ids of special strings between them."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        words: list[str | int] = []
        for part in self.special_split.split(piece) if self.special_split else [piece]:
            if part in self.special:
                words.append(self.special[part])
            else:
                # Lower case character by character: a final sigma is not special.
                words += self.split.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return words

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as little-endian 32-bit numbers."""
        words: list[bytes] = []
        ends = []  # how many words there are up to the end of each piece
        special = []
        for piece in pieces:
            for word in self._words(piece):
                if isinstance(word, int):
                    special.append((len(words), word))
                words.append(b"-" if isinstance(word, int) else word.encode())
            ends.append(len(words))
        stops = np.cumsum([0, *map(len, words)])
        symbols = np.frombuffer(b"".join(words), np.uint8)
        ids = self.inner[symbols]
        ids[stops[1:] - 1] = self.last[symbols[stops[1:] - 1]]
        self._merge(ids, stops)
        for word, number in special:
            ids[stops[word]] = number
        kept = np.concatenate([[0], np.cumsum(ids >= 0)])[stops[[0, *ends]]] * 4
        data = ids[ids >= 0].astype("<i4").tobytes()
        return [data[a:b] for a, b in zip(kept.tolist(), kept[1:].tolist())]

    def _merge(self, ids: np.ndarray, stops: np.ndarray) -> None:
        """Apply all merges to ``ids``; a symbol merged into the one before it becomes -1.

        ``stops`` tells where words start and end; no pair crosses them.
        """
        places = np.arange(len(ids))
        last_seen = np.empty(len(ids), np.int64)
        after, before = places + 1, places - 1
        after[stops[1:] - 1] = before[stops[:-1]] = -1
        where: dict[int, list[np.ndarray]] = {}  # positions of each pair that has a rank, by that rank
        active: list[int] = []

        def index(lefts: np.ndarray) -> None:
            """Note the pairs that start at ``lefts``."""
            pairs = ids[lefts] << 32 | ids[after[lefts]]
            found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = self.keys[found] == pairs
            ranks, lefts = self.ranks[found[known]], lefts[known]
            order = np.argsort(ranks, kind="stable")
            ranks, lefts = ranks[order], lefts[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, at in zip(ranks[starts].tolist(), np.split(lefts, starts[1:])):
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(active, rank)
                where[rank].append(at)

        index(places[after >= 0])
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            at = np.concatenate(where.pop(rank))
            order = np.arange(len(at))
            last_seen[at] = order
            at = at[last_seen[at] == order]  # each position once
            while len(at):
                at = at[(ids[at] == left) & (after[at] >= 0)]
                at = at[ids[after[at]] == right]  # else an earlier merge has taken one of the two
                first = at
                if left == right:  # in a run of equal symbols, pairs form from its start
                    first = at[(before[at] < 0) | (ids[before[at]] != left)]
                gone = after[first]
                ids[first], ids[gone] = merged, -1
                beyond = after[gone]
                after[first] = beyond
                before[beyond[beyond >= 0]] = first[beyond >= 0]
                ahead = before[first]
                index(np.concatenate([first[beyond >= 0], ahead[ahead >= 0]]))
                at = at if left == right else at[:0]


class TextEncoder:
    """Encodes whole texts, with a cache of pieces."""

    def __init__(self, definition: str, size: int = MAX_CACHED):
        self.merger, self.size, self.known = PairMerger(definition), size, {}

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Lists of 32-bit ids."""
        encoded: list[bytes] = []
        group: list[list[bytes]] = []
        held = 0
        for text in texts:
            raw = text.encode()
            group.append(raw.split())
            held += len(raw)
            if held >= SPLIT_BYTES:
                encoded += self._joined(group)
                group, held = [], 0
        encoded += self._joined(group)
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(encoded))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    def _joined(self, texts: list[list[bytes]]) -> list[bytes]:
        wanted = set().union(*texts)
        if len(self.known) > self.size:
            self.known = {}
        new = list(wanted - self.known.keys())
        self.known.update(zip(new, self.merger.encode([piece.decode() for piece in new])))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    """This worker's encoder, kept with its cache from task to task."""
    return TextEncoder(definition)


def codec(spark: SparkSession, tokenizer_path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """``(encode, decode)``: text column to arrays of ids, and back to the vocabulary's strings joined by blanks.

    The vocabulary has no decoder of its own, so the decoded text shows token and word ends as the library's does.
    """
    shared = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoder(shared.value).encode(text.as_py() or "" for text in texts)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        names = _encoder(shared.value).merger.names.take(ids.values)
        if names.null_count > ids.values.null_count:
            raise ValueError("ids that the vocabulary does not have")
        return pc.if_else(ids.is_valid(), pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names), " "), None)

    return encode, decode


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` (``text``) with ``ids``, an array of token ids."""
    encode, _ = codec(docs.sparkSession, tokenizer_path)
    return unpacked(packed(docs).withColumn("ids", encode(F.col("row")["text"])), docs.columns, ids=F.col("ids"))


def codec_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    encode, decode = codec(spark, posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = table(spark, tables_dir, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    read = encoded.select("doc_id", "ids", decode(F.col("ids")).alias("decoded"))
    return read.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
