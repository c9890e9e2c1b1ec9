"""The source audit against plain Python: exact integers, ties, nulls and languages without terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from eventlens.llm import divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_differences(rows):
    """All rows of the audit, by counting and comparing every term of every pair."""
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [term.translate(LOWER) for term in re.findall(TERM, text or "")]
        counts[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    out = []
    for lang, found in texts.items():
        kept = [term for term, n in found.items() if n >= divergence.MIN_DOCUMENTS]
        sources = [s for group, s in counts if group == lang]
        overall = sum((counts[lang, s] for s in sources), Counter())

        def p(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + divergence.SCALE * (count[term] + 1) // (total + len(kept)) for term in kept}

        shares, q = {s: p(counts[lang, s]) for s in sources}, p(overall)
        for s in sources:
            pairs = [(o, sum((shares[s][t] - shares[o][t]) ** 2 // shares[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (shares[s][t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, s][t] and shares[s][t] > q[t]]
            for part, items, limit in [("pair", pairs, None), ("term", terms, divergence.TOP_TERMS)]:
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def differences(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    found = divergence.source_differences(docs).select("lang", "source", "part", "item", "value", "rank")
    return sorted(map(tuple, found.collect()))


def test_equals_a_comparison_of_every_term(spark):
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "kmnpé" for b in "aeiouöAE"] + ["the"] * 20
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice(["x", "y"]), rng.choice("abcd")) for _ in range(80)]
    assert differences(spark, rows) == plain_differences(rows)


def test_a_block_may_need_several_trees(monkeypatch):
    rng = random.Random(4)
    counts = [("a" if rng.random() < 0.5 else "b", f"t{i}", rng.randint(1, 9), None, None) for i in range(60)]
    rows = pa.table(dict(zip(["source", "term", "n", "total", "kept"], map(
        list, zip(*counts, *[(s, None, None, sum(r[2] for r in counts if r[0] == s), 60) for s in "ab"])))))
    whole = divergence._compared((pa.scalar("x"), pa.scalar(0)), rows)
    monkeypatch.setattr(divergence, "TREE_TERMS", 7)
    assert divergence._compared((pa.scalar("x"), pa.scalar(0)), rows) == whole and len(whole) > 20


def test_null_and_odd_rows_count_as_empty_strings(spark):
    rows = [(None, None, None), ("Same same", None, "b"), ("same", "", None), ("SAME 1 2", "", "b"), ("rare", "z", "b"), ("", "z", "a"),
            ("rare", "z", None), ("alone", "w", "a"), ("alone", "w", "a"), ("alone", "w", "a")]
    got = differences(spark, rows)
    assert got == plain_differences(rows)
    assert ("z", "a", "pair", "b", 0, 2) in got  # no term of z is in three texts
    assert not [row for row in got if row[0] == "w"]  # a single source has no others and is its language


def test_empty_table_has_no_differences(spark):
    assert differences(spark, []) == []


def test_trees_share_equal_subtrees_and_count_every_place():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 3, (6, 100))
    counts[4] = counts[1]
    trees = divergence.CountTrees(counts)
    assert trees.roots[4] == trees.roots[1] != trees.roots[0]
    for one in range(6):
        for other in range(6):
            x, y, times = trees.leaf_pairs(one, other)
            got = dict(zip(zip(trees.leaves[x].tolist(), trees.leaves[y].tolist()), times.tolist()))
            assert got == Counter(zip(counts[one].tolist(), counts[other].tolist()))


def test_probabilities_of_very_frequent_terms_do_not_overflow():
    assert divergence.probabilities(np.array([10**12]), 10**13, 1).tolist() == [1 + 10**9 * (10**12 + 1) // (10**13 + 1)]


def test_results_of_blocks_do_not_grow_with_the_partitions_of_a_shuffle(spark):
    rows = [(" ".join(f"t{chr(97 + i % 20)}{chr(97 + j)}" for j in range(20)), "x", "abc"[i % 3]) for i in range(240)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        found = divergence.block_differences(docs)
        assert found.where("part = 'pair'").count() == 6  # 400 terms are one block; each of 3 sources has two others
        assert differences(spark, rows) == plain_differences(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
