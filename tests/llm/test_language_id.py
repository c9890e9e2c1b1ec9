"""Language identification: exact longest matches, held-out accuracy and odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.llm.language_id import SuffixAutomaton, identifier, language_report, learn, spelled


def test_pieces_are_the_longest_matches():
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices("ab c", k=rng.randint(1, 60)))
        word = "".join(rng.choices("ab cé", k=rng.randint(0, 20)))
        at = count = 0
        while at < len(word):
            size = 1
            while at + size < len(word) and word[at:at + size + 1] in text:
                size += 1
            at, count = at + size, count + 1
        assert SuffixAutomaton(text).pieces(word) == count


def test_words_are_spelled_in_composed_lower_case():
    assert [spelled(w) for w in ["the", "", "É", "É", "「」", "café—bar"]] == [" the ", "", " é ", " é ", "", " café bar "]


def test_held_out_texts_get_their_language(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    right = language_report(spark, sf01).where("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert right[0] >= 0.98 and 0 <= right[1] and right[2] <= 1


LABELLED = [("the cat and the dog", "en"), ("THE END", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("le chat", None), ("123", "xx")]


def test_odd_texts_have_a_defined_result(spark):
    automata = learn(spark.createDataFrame(LABELLED, "text string, lang string"))
    assert sorted(automata) == ["de", "en"]
    texts = ["the dog", "und die", None, "", "12 — 3!", "猫", "x" * 100_000, "The Dog", "the dog"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").coalesce(1)
    got = [tuple(r.found) for r in rows.select("i", identifier(spark, automata)(F.col("text")).alias("found")).orderBy("i").collect()]
    assert [lang for lang, _ in got[:5]] == ["en", "de", "und", "und", "und"]
    assert {lang for lang, _ in got[5:7]} <= {"en", "de"}
    assert got[7] == got[8] == got[0] and all(0 <= score <= 1 for _, score in got)


def test_without_labels_every_text_is_unknown(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    rows = spark.createDataFrame([("the",)], "text string").select(identifier(spark, learn(empty))(F.col("text")).alias("found"))
    assert tuple(rows.first().found) == ("und", 0.0)


def test_too_many_labels_are_an_error(spark):
    many = spark.range(100).select(F.lit("a text").alias("text"), F.col("id").cast("string").alias("lang"))
    with pytest.raises(ValueError, match="languages"):
        learn(many)
