"""Quality rules, line de-duplication, decontamination, personal data and chats, on small rows with odd ones among them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.llm import chat, decontaminate, line_dedup, pii, quality

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int, row string"


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents; the column ``row`` clashes with a working column's name."""
    rows = [(i, prose(i), "en", "web", 0, "x") for i in range(80)]
    rows += [(100, "### $$$ " * 60 + prose(100), "en", "web", 0, None), (101, None, None, None, None, None),
             (102, "", "en", None, 0, "x"), (103, "same " * 80, "en", "web", 0, "x"), (5, prose(5), "en", "web", 0, "x")]
    return spark.createDataFrame(rows, DOCUMENT)


def test_counts_of_words_in_repeated_windows(spark):
    eight = "a b c d e f g h"
    texts = [f"{eight} {eight}", f"{eight} x {eight} y", eight, "a " * 20, None, "a b\na b\n\n c"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(quality.text_counts(F.col("t")).alias("c")).select("c.*")
    assert [r.n_repeat_words for r in found.collect()] == [16, 16, 0, 20, 0, 0]
    assert [r.n_dup_lines for r in found.collect()] == [0, 0, 0, 0, 0, 1]


def test_outliers_go_and_ordinary_texts_stay(documents):
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(80), 5])
    assert quality.keep_good(documents.limit(0)).count() == 0


def test_later_passages_go(spark):
    passage = prose(1)
    short = prose(2, 12)
    rows = [(1, f"{prose(3)}\n{passage}\n{short}"), (2, f"{prose(4)}\n\n{passage}\nend\n{short}"), (3, passage), (4, None), (None, passage)]
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {None: passage, 1: f"{prose(3)}\n{short}", 2: f"{prose(4)}\nend\n{short}", 4: None}


def test_short_lines_find_their_passage(spark):
    lines = [prose(i, 12) for i in range(6)]
    rows = [(1, "\n".join([*lines, prose(20)])), (2, "\n".join([prose(21), *lines])), (3, "\n".join(lines[:3]))]
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: rows[0][1], 2: prose(21), 3: rows[2][1]}


def lines_left(texts: dict[int, str]) -> dict[int, list[str]]:
    """The lines that stay if every shortest run of 50 words or more goes unless nothing before it is equal."""
    lines = {k: [line.strip() for line in (text or "").split("\n") if line.strip()] for k, text in texts.items()}
    places: dict[tuple, list] = {}
    for k in sorted(lines):
        sizes = [len(line.split()) for line in lines[k]]
        for start in range(len(sizes)):
            for end in range(start + 1, len(sizes) + 1):
                words = sum(sizes[start:end])
                if words >= 50 and (words - sizes[start] < 50 or words - sizes[end - 1] < 50):
                    places.setdefault(tuple(lines[k][start:end]), []).append((k, start))
    gone = {(k, line) for run, found in places.items() for k, start in found
            if k != found[0][0] or start >= found[0][1] + len(run) for line in range(start, start + len(run))}
    return {k: [line for i, line in enumerate(found) if (k, i) not in gone] for k, found in lines.items()}


def test_line_dedup_equals_a_comparison_of_all_runs(spark):
    draw = random.Random(1)
    pool = [prose(i, draw.choice([1, 5, 10, 20, 30, 60])) for i in range(25)]
    texts = {}
    for number in range(120):
        lines = []
        while draw.random() < 0.93:
            first = draw.randrange(20)
            lines += pool[first:first + draw.randint(1, 6)] if draw.random() < 0.7 else [prose(draw.randrange(999), draw.randint(1, 30))]
        texts[number] = "\n ".join(lines)
    long, short, other = prose(1, 60), prose(2, 20), prose(3, 20)
    # The last text's first run has parts in several texts; text 203 repeats itself; text 204 is one word on every line.
    texts |= {200: None, 201: long, 202: f"{long}\n{short}", 203: "\n".join([prose(4), short, other] * 2), 204: "x\n" * 120,
              205: f"{long}\n{short}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r.doc_id: (r.text or "").split("\n") if r.text else [] for r in line_dedup.remove_repeated_lines(docs).collect()}
    want = lines_left(texts)
    assert {k: [line.strip() for line in left.get(k, []) if line.strip()] for k in texts} == want
    assert want[205] == [] and len(want[203]) == 3 and len(want[204]) == 50


def test_benchmark_passages_are_found_and_cut(spark, documents):
    item = prose(7, 30)
    benchmark = spark.createDataFrame([("q1", item), ("q2", "Two Words"), ("q3", None), ("q4", item)], "item_id string, text string")
    docs = spark.createDataFrame(
        [(1, f"Before, {item.upper()}! After."), (2, "has two words."), (3, prose(8)), (4, None), (3, prose(8))], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, sorted(r.hit), sorted(r["items"]), r.copies) for r in decontaminate.scan(docs, benchmark).collect()}
    assert found == {1: (32, list(range(1, 31)), ["q1", "q4"], 1), 2: (3, [1, 2], ["q2"], 1), 3: (60, [], [], 2), 4: (0, [], [], 1)}
    assert sorted(r.doc_id for r in decontaminate.decontaminate(docs, benchmark).collect()) == [3, 3, 4]
    cut = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, benchmark, "spans").collect()}
    assert cut[1] == "Before! After." and cut[2] == "has." and cut[3] == prose(8)
    assert decontaminate.decontaminate(docs, benchmark.limit(0)).count() == 5


def test_personal_data(spark):
    """All data here is made up; the card and account numbers are published test numbers."""
    texts = {
        "mail é a.b@x.org, or c@d.e_f@g.hi": ["email:7:16", "email:21:26", "email:26:33"],
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112": ["card:5:24"],
        "at 10.0.0.1 and 999.1.1.1 call +1 (555) 010-9999": ["ip:3:11", "phone:31:48"],
        "iban GB82 WEST 1234 5698 7654 32": ["iban:5:32"],
        "iban GB82 WEST 1234 5698 7654 32 Please": ["iban:5:32"],
        "iban GB82 WEST 1234 5698 7654 32 BIC 2024": ["iban:5:32"],
        "iban GB82WEST12345698765432 7 DE89 3704 0044 0532 0130 00 A": ["iban:5:27", "iban:30:57"],
        "iban GB82 WEST 1234 5698 7654 33 Please": [],
        "ssn 078-05-1120": ["national_id:4:15"],
        "order 078-05-1120": [],
        "1" * 30_000 + " " + "x" * 30_000 + "@": [],
    }
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = {r.text: [f"{s.kind}:{s.start}:{s.end}" for s in r.pii] for r in pii.find_pii(docs).collect()}
    assert found == texts | {None: []}


def test_chats_read_back_what_was_said(spark):
    """The texts are made up and imitate the template's own control strings."""
    said = [(1, 2, "user", r"a\l<part>\b"), (1, 1, "user", "</turn>\n<turn:assistant>\n"), (1, 3, "assistant", None),
            (1, 4, "assistant", "ok\\"), (None, None, None, None)]
    chats = chat.format_chats(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in chats.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                               chat.learnt_text(F.col("segments")).alias("learnt")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", said[1][3]), ("user", said[0][3]), ("assistant", ""), ("assistant", "ok\\")]
    assert read[1].learnt == "ok\\" and [tuple(t) for t in read[None].turns] == [("", "")]
