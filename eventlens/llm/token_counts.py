"""Token counts of whole texts, by looking up the pieces between white space.

A text's tokens are those of its pieces, one after the other, as long as the
tokenizer lets no token cross white space. So it is enough to know each piece's
number of tokens, and there are two tiers of such numbers. A broadcast table
holds the pieces that the tokenizer's vocabulary has as whole words: those that
were frequent in the text it was made from. All other pieces are encoded by the
tokenizer itself when a worker first meets them, and kept in that worker's
cache. Nothing is shuffled, and counts are the tokenizer's own.

A cache holds at most two generations of ``GENERATION`` pieces. When the newer
one is full, the older one is dropped; its pieces are encoded again if they
come back.

Odd input: a null text counts as empty and has no tokens; special strings in a
text are handled as the tokenizer does by default.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import table

MAX_TOKENS = 2048
GENERATION = 250_000


class Generations(dict):
    """Values by piece, made when first asked for and dropped once two later generations are full."""

    def __init__(self, make: Callable[[bytes], int], size: int = GENERATION):
        super().__init__()
        self.make, self.size = make, size
        self.known: dict[bytes, int] = {}
        self.older: dict[bytes, int] = {}

    def __missing__(self, piece: bytes) -> int:
        value = self.known.get(piece)
        if value is None:
            value = self.older.get(piece)
        if value is None:
            value = self.make(piece)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[piece] = value
        return value


def load_tokenizer(definition: str):
    """The tokenizer of a ``tokenizers`` JSON text, without truncation or padding; it must not let tokens cross white space."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids("to be\n or") != ids("to") + ids("be") + ids("or"):
        raise ValueError("tokens of this tokenizer hold white space, so texts can't be counted piece by piece")
    return tokenizer


def read_definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def whole_words(definition: str) -> dict[bytes, int]:
    """The number of tokens, mostly one, of each vocabulary entry that is a plain word by itself."""
    tokenizer = load_tokenizer(definition)
    suffix = tokenizer.model.end_of_word_suffix or ""
    words = sorted({t.removesuffix(suffix) for t in tokenizer.get_vocab(with_added_tokens=False)
                    if t.isascii() and t.endswith(suffix) and t.removesuffix(suffix).isalnum()})
    return {w.encode(): len(e) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False))}


@lru_cache(maxsize=2)
def _lengths(definition: str) -> Generations:
    """This worker's cache of pieces beyond the table of whole words, kept from task to task."""
    tokenizer = load_tokenizer(definition)
    return Generations(lambda piece: len(tokenizer.encode(piece.decode(), add_special_tokens=False)))


def token_counter(spark: SparkSession, tokenizer_path: str) -> Callable[[Column], Column]:
    """A function that gives a text column's numbers of tokens, for the tokenizer file at ``tokenizer_path``.

    The file is read by the driver and sent to the executors with the table of whole words.
    """
    definition = read_definition(tokenizer_path)
    shared = spark.sparkContext.broadcast((definition, whole_words(definition)))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        definition, frequent = shared.value
        lengths = _lengths(definition)
        lengths.known = frequent
        length = lengths.__getitem__
        return pa.array([sum(map(length, (text.as_py() or "").encode().split())) for text in texts], pa.int64())

    return counted


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` (``text``) with ``n_tokens``."""
    return docs.withColumn("n_tokens", token_counter(docs.sparkSession, tokenizer_path)(F.col("text")))


def token_count_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``MAX_TOKENS`` tokens."""
    path = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
