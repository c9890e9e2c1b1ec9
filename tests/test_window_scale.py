"""Sliding windows are counted and ranked without holding a row for each window and key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.windows import panes_to_windows, sliding_counts, top_in_sliding_windows, top_in_windows, top_n
from tests.conftest import rows_of

SLIDE_MS, PANES = 300_000, 12


def _views(spark, n: int = 3000):
    draw = random.Random(3)
    rows = [(draw.randint(-40, 40) * 100_000, f"i{int(draw.expovariate(0.1))}") for _ in range(n)]
    return rows, spark.createDataFrame([*rows, (0, None)], "t long, item string")


@pytest.mark.parametrize("parts", [None, 3])
def test_windows_are_summed_without_a_counter_for_each(spark, parts):
    rows, df = _views(spark)
    counted = sliding_counts(df, F.col("t"), ["item"], parts=parts)
    want = {}
    for t, item in [*rows, (0, None)]:
        for first in range(t // SLIDE_MS - PANES + 1, t // SLIDE_MS + 1):
            want[first * SLIDE_MS, item] = want.get((first * SLIDE_MS, item), 0) + 1
    assert {(r[0], r[1]): r[2] for r in counted.select(F.unix_millis("window_start"), "item", "n").collect()} == want
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Window ")]  # nothing is added up after windows are formed


def test_only_rows_that_may_be_among_the_first_are_ranked(spark):
    _, df = _views(spark)
    counts = sliding_counts(df, F.col("t"), ["item"])
    best = top_in_windows(counts, ["window_start"], "n", ["item"], 3)
    assert rows_of(best) == rows_of(top_n(counts, ["window_start"], "n", ["item"], 3))
    assert "_bound" in best._jdf.queryExecution().optimizedPlan().toString()


def test_late_rows_join_open_windows_only(spark):
    panes = spark.createDataFrame([(5, 0, "a", 1), (5, 5, "a", 2), (5, 6, "a", 4)], "pane long, first long, item string, n long")
    found = panes_to_windows(panes, ["item"], PANES * SLIDE_MS, SLIDE_MS, "n", "first").orderBy("window_start").collect()
    assert [r["n"] for r in found] == [1, 1, 1, 1, 1, 3]


@pytest.mark.parametrize("parts, n", [(None, 1), (3, 3)])
def test_windows_are_formed_only_for_keys_that_may_be_among_the_first(spark, parts, n):
    _, df = _views(spark)
    df = df.withColumn("kind", F.when(F.col("t") % 3 == 0, "a"))
    for keys in (["item"], ["kind", "item"]):
        groups = ["window_start", *keys[:-1]]
        best = top_in_sliding_windows(df, F.col("t"), keys, "n", ["item"], n, parts)
        assert rows_of(best) == rows_of(top_n(sliding_counts(df, F.col("t"), keys), groups, "n", ["item"], n))


def test_rare_keys_are_left_out_before_windows_are_formed(spark):
    # Three items with 50 views in every pane, and 5000 items with a single view each.
    often = spark.range(0, 48 * 150).select((F.col("id") % 48 * SLIDE_MS).alias("t"), F.concat(F.lit("often"), F.floor(F.col("id") / 48) % 3).alias("item"))
    rare = spark.range(5000).select((F.col("id") % 48 * SLIDE_MS).alias("t"), F.concat(F.lit("rare"), "id").alias("item"))
    best = top_in_sliding_windows(often.unionByName(rare), F.col("t"), ["item"], "n", ["item"])
    inner = best.where(F.unix_millis("window_start").between(0, 36 * SLIDE_MS))
    assert {tuple(r) for r in inner.select("item", "n").collect()} == {(f"often{i}", 600) for i in range(3)}
    assert "LeftSemi" in best._jdf.queryExecution().optimizedPlan().toString()
