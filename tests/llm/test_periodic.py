"""Periodic runs against a search of every period, and what is left of texts with runs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from eventlens.llm import periodic
from tests.conftest import rows_of


def plain_runs(words):
    """Every run as (start, length, period), by trying all periods."""
    longest = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(periodic.MIN_WORDS, periodic.MIN_PERIODS * period):
                    longest.setdefault((start, length), period)
                start = None
    return sorted(((s, n, period) for (s, n), period in longest.items()), key=lambda run: (run[0], run[2]))


def made_up_texts():
    rng = random.Random(1)
    for number in range(200):
        size = rng.randint(0, 250)
        if number % 5 == 0:
            yield rng.choices("ab", k=size)
        elif number % 5 == 1:
            yield ["a"] * size
        elif number % 5 == 2:
            yield [str(rng.randint(0, 50)) for _ in range(size)]
        elif number % 5 == 3:  # a Fibonacci word, which is full of runs
            short, long = ["a"], ["a", "b"]
            while len(long) < size:
                short, long = long, long + short
            yield long
        else:
            words = []
            while len(words) < size:
                part = rng.choices("abcdefgh", k=rng.randint(1, 60))
                words += (part * 9)[:rng.randint(len(part), 4 * len(part) + 20)]
            yield words


def test_runs_equal_a_search_of_every_period():
    texts = list(made_up_texts())
    found, collapsed = periodic._search(pa.array([" \n".join(words) + " " * (i % 2) for i, words in enumerate(texts)]))
    total = 0
    for words, runs, left in zip(texts, found, collapsed.to_pylist()):
        want = plain_runs(words)
        assert [tuple(run.values()) for run in runs] == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert left == " ".join(word for i, word in enumerate(words) if i not in repeated)
        total += len(want)
    assert total > 300


def test_block_copies_have_zero_difference():
    numbers = np.random.default_rng(3).integers(1, 3, 400)
    starts = np.arange(0, 384, 16)
    at, distance = periodic._block_copies(numbers, starts, 16, 16)
    want = {(s, d) for s in starts.tolist() for d in range(16, 32)
            if s + d + 16 <= 400 and (numbers[s:s + 16] == numbers[s + d:s + d + 16]).all()}
    assert {(s, d) for s, d in zip(at.tolist(), distance.tolist()) if s + d + 16 <= 400} == want


def test_a_long_text_of_one_word_is_one_run():
    found, collapsed = periodic._search(pa.array(["na " * 100_000]))
    assert found == [[{"start": 0, "length": 100_000, "period": 1}]] and collapsed.to_pylist() == ["na"]


def test_collapse_keeps_other_texts_and_columns(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "a  b\n", "y"), (4, "go  on " * 20 + "now", "z"), (4, "go  on " * 20 + "now", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    assert rows_of(periodic.collapse_runs(docs)) == sorted([*rows[:3], *[(4, "go on now", "z")] * 2], key=repr)
    assert periodic.collapse_runs(docs.where("false")).count() == 0


def test_report_names_the_strongest_run(spark):
    text = " ".join(["a b c"] * 10 + ["x"] + ["d"] * 30)
    docs = spark.createDataFrame([(1, text), (2, "one two")], "doc_id bigint, text string")
    strong, none = periodic.periodic_run_report(docs).orderBy("doc_id").collect()
    assert tuple(strong)[:6] == (1, 2, 31, 30, 1, 30_000)
    assert tuple(none)[:6] == (2, 0, None, None, None, None)
