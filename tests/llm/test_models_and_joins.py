"""Tokenizer operators against the tokenizers library, joins against brute force, and the language model's parts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import bpe, near_duplicates, token_counts, url_filter
from eventlens.llm.components import connected_components

ODD_TEXTS = ["", "  ", "a<|endoftext|>b <|EndOfText|>", "ΑΣ ΑΣ. Σ", "can't DON'T", "aaaa aaaaaaa", "É é 中文 123", "x y\x85z", "the " * 3000]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_matches_the_library(spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, None])], "doc_id long, text string")
    _, decode = bpe.codec(spark, tokenizer_path)
    counted = token_counts.count_tokens(bpe.encode_texts(docs, tokenizer_path), tokenizer_path)
    for row in counted.withColumn("decoded", decode(F.col("ids"))).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(3)
    base = [[draw.choice("abcdefghijklmnop") * draw.randint(1, 6) for _ in range(n)] for n in (30, 80, 200)]
    texts = [None, "", "one", "one", "a b c d e", "A  b\nc d e"]
    for words in base:
        for changes in range(8):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j, other in enumerate(sets[:i]):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    found = near_duplicates.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_long_texts_link_at_the_limit_whatever_their_bit_maps_length(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(5204)]
    # Sets of 1,000 to 5,200 shingles: the maps of some partners are twice as long as their own.
    kept = {5200: 4160, 4200: 3360, 1250: 1000, 1100: 1020}
    texts, groups = [], {}
    for start, (whole, part) in enumerate(kept.items()):
        own = [f"{start}{word}" for word in words[:whole + 4]]
        first = len(texts)
        texts += [" ".join(own), " ".join(own[:part + 4]), " ".join(own[:whole * 79 // 100 + 4] + ["end"] * 4)]
        # The third is under the limit against the first, but at it against the second.
        groups |= {first: first, first + 1: first, first + 2: first}
    texts.append(" ".join(words))
    found = near_duplicates.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == groups | {len(texts) - 1: len(texts) - 1}


def test_blocks_reach_aliases_and_allows_come_first(spark):
    pages = spark.createDataFrame([
        (1, "http://a.net/x", '<meta http-equiv="refresh" content="0; url=http://b.com/de/1">'), (2, "https://www.A.net/x/?utm_source=f#t", None),
        (3, "http://b.com/de/1", ""), (4, None, None), (5, "no host", "x"), (6, "http://c.net/1", '<link rel="canonical" href="http://b.com/de/2">'),
        (7, "http://b.com/de/2", '<link rel="canonical" href="http://b.com/fr/2">'), (8, "http://b.com/fr/2", "")], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "allow"}


def test_all_links_of_a_page_make_aliases(spark):
    """Made-up pages; the rules block ``b.com/de/``."""
    base = "http://b.com/de/x/1?q"
    targets = {"next.html": "http://b.com/de/x/next.html", "../2?a=/..#f": "http://b.com/de/2?a=/..#f", "/a/./b/": "http://b.com/a/b/",
               "//c.net/x": "http://c.net/x", "?p=2": "http://b.com/de/x/1?p=2", "https://d.net": "https://d.net", "/go?u=http://e.net": "http://b.com/go?u=http://e.net"}
    found = spark.createDataFrame(list(targets.items()), "t string, want string").select("want", url_filter.resolved(F.col("t"), F.lit(base)).alias("got"))
    assert [r.got for r in found.collect()] == list(targets.values())
    pages = [
        ("http://a.net/1", '<meta http-equiv="refresh" content="30"><link rel="canonical" href="http://b.com/de/1">'),
        ("http://a.net/2", '<meta http-equiv="refresh" content="5; url=http://a.net/2"><link href=http://b.com/de/2 rel=canonical>'),
        ("http://a.net/3", """<META content="0;URL='http://b.com/de/3'" http-equiv=refresh>"""),
        ("http://a.net/4", '<link rel="canonical" href="//b.com/de/4">'), ("http://a.net/d/5", '<meta http-equiv="refresh" content="0; url=6">'),
        ("http://a.net/d/6", '<link rel="canonical" href="http://b.com/de/6">'), ("http://a.net/7", '<link rel="next" href="http://b.com/de/7">'),
        *((f"http://b.com/de/{i}", "") for i in (1, 2, 3, 4, 6, 7))]
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "url string, html string")).where("url like 'http://a%'")
    assert {r.url[-1]: r.verdict for r in judged.collect()} == dict.fromkeys("123456", "block") | {"7": "allow"}


def test_texts_that_share_only_a_phrase_stay_apart(spark):
    draw = random.Random(8)
    phrase = "all rights reserved by the owner of this page"
    words = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(n))
    texts = [f"{phrase} {words(draw.randint(2, 40))}" for _ in range(400)] + [phrase] * 3
    found = near_duplicates.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    groups = {r.doc_id: r.component_id for r in found.collect()}
    # The phrase has five shingles, and two more words make seven: less than 80 per cent in common.
    assert groups == {i: min(i, 400) if i >= 400 else i for i in range(403)}
