"""A corpus pipeline: from raw documents to token ids, in five stages.

Each stage reads what the one before it kept, so their order is part of the
design: cheap per-document rules first, then repeated passages, then
near-duplicate documents, benchmark passages, and last the encoding.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import bpe, decontaminate, line_dedup, near_duplicates, quality
from eventlens.llm.common import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return line_dedup.remove_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    return decontaminate.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return bpe.encode_texts(docs, posixpath.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_texts),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's result is written as Parquet to a new folder under
    ``spark.checkpoint.dir`` and read back as the next stage's input.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder that the whole cluster shares")
    work = posixpath.join(root, f"corpus-{uuid.uuid4().hex}")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = posixpath.join(work, str(number))
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
