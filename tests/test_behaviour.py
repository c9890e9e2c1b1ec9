"""Behaviour log jobs: parsing, quarantine, sliding windows and top-N."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.operators.parse import parse_behavior_lines
from eventlens.plans import behaviour as b
from eventlens.plans import reference_sql
from tests.conftest import assert_same, rows_of


def test_parse_matches_reference_sql(spark, sf01):
    assert_same(b.parse_behaviors(spark, sf01), sf01, reference_sql("parse_behaviors"))


def test_hot_items_matches_reference_sql(spark, sf01):
    assert_same(b.hot_items(spark, sf01), sf01, reference_sql("hot_items"))


def test_every_line_parsed_or_quarantined(spark, sf01):
    valid = b.parse_behaviors(spark, sf01).select("line_no")
    rejected = b.behavior_parse_rejects(spark, sf01).select("line_no")
    lines = spark.read.parquet(f"{sf01}/behavior_lines.parquet")
    assert valid.join(rejected, "line_no").count() == 0
    assert valid.count() + rejected.count() == lines.count()


def test_parse_golden_cases(spark):
    lines = spark.createDataFrame(
        [
            (1, "u1,A,c1,pv,1704067200"),
            (2, "user_id,item_id,category_id,behavior,timestamp"),
            (3, ""),
            (4, "u1,A,c1,pv,"),
            (5, "u1,A,c1,pv,17040672\r"),
            (6, "u1,A,c1,pv, 17"),
            (7, "u1,A,,pv,+5,extra"),
            (8, "u1,A,c1,pv,1.5"),
            (9, "u1,A,c1,pv,99999999999999"),
            (10, "u1,A,c1,pv,-9223372036854"),
            (11, ",,,,7,,"),
            (12, "u1,A,c1,pv,-9223372036854775808"),
            (13, "u1,A,c1,pv,+0000000000000000000000000000001"),
            (14, "u1,A,c1,pv,12\n"),
        ],
        "line_no bigint, line string",
    )
    out = parse_behavior_lines(lines).withColumn("ts", F.unix_seconds("ts"))
    parsed = {r["line_no"]: r for r in out.collect()}
    assert parsed[1]["reason"] is None
    assert parsed[1]["ts"] == 1704067200
    assert parsed[10]["ts"] == -9223372036854
    assert [parsed[i]["reason"] for i in (2, 3, 4)] == ["time", "fields", "fields"]
    assert [parsed[i]["reason"] for i in (5, 6, 8, 9)] == ["time"] * 4
    assert parsed[7]["reason"] is None and parsed[7]["category_id"] == ""
    assert parsed[10]["reason"] is None
    assert parsed[11]["reason"] is None and parsed[11]["user_id"] == ""
    assert parsed[12]["reason"] == "time"
    assert parsed[13]["reason"] is None and parsed[13]["ts"] == 1
    assert parsed[14]["reason"] == "time"


def test_fail_fast_stops_at_invalid_line(spark):
    lines = spark.createDataFrame([(1, "a,b,c,pv,1"), (2, "junk")], "line_no bigint, line string")
    with pytest.raises(Exception, match="malformed"):
        parse_behavior_lines(lines, fail_fast=True).collect()


def _views(spark, views):
    base = 1704067200  # 2024-01-01 00:00 UTC
    rows = [(i, f"u,{item},c,pv,{base + s}") for i, (item, s) in enumerate(views)]
    return spark.createDataFrame(rows, "line_no bigint, line string")


def test_hot_items_golden_windows(spark, tmp_path):
    # A at 0, 10, 20 s; B at 30, 40, 300 s; C at 50 s; D at 60 s.
    lines = _views(spark, [("A", 0), ("A", 10), ("A", 20), ("B", 30), ("B", 40),
                           ("B", 300), ("C", 50), ("D", 60)])
    lines.write.parquet(str(tmp_path / "behavior_lines.parquet"))
    got = b.hot_items(spark, str(tmp_path)).orderBy("window_start", "rank").collect()
    windows = sorted({r["window_start"] for r in got})
    assert len(windows) == 13 and len(got) == 37
    first = [(r["item_id"], r["views"]) for r in got if r["window_start"] == windows[0]]
    assert first == [("A", 3), ("B", 2), ("C", 1)]
    last = [(r["item_id"], r["views"]) for r in got if r["window_start"] == windows[-1]]
    assert last == [("B", 1)]
    middle = [(r["item_id"], r["views"]) for r in got if r["window_start"] == windows[5]]
    assert middle == [("A", 3), ("B", 3), ("C", 1)]


def test_sliding_counts_sum_to_twelve_per_view(spark, sf01):
    counts = b.sliding_item_counts(spark, sf01)
    total = counts.agg(F.sum("views")).first()[0]
    assert total == 12 * b.filter_page_views(spark, sf01).count()


def test_report_renders_ranks_in_order(spark, tmp_path):
    lines = _views(spark, [("A", 0), ("A", 10), ("B", 30)])
    lines.write.parquet(str(tmp_path / "behavior_lines.parquet"))
    rep = b.hot_items_report(spark, str(tmp_path)).orderBy("window_start").first()["report"]
    assert rep == (
        "-" * 39 + "\n"
        "window 2023-12-31 23:05:00.0~2024-01-01 00:05:00.0\n"
        "top 1: item A, views 2\n"
        "top 2: item B, views 1\n"
    )


def test_closed_windows_and_late_views(spark, tmp_path):
    # The third view arrives two hours behind the second: its windows are closed.
    lines = _views(spark, [("A", 7200), ("B", 14400), ("C", 7210), ("D", 14399)])
    lines.write.parquet(str(tmp_path / "behavior_lines.parquet"))
    late = rows_of(b.late_views(spark, str(tmp_path)).select("line_no", "item_id"))
    assert late == [(2, "C"), (3, "D")]
    closed = b.hot_items_closed_windows(spark, str(tmp_path))
    items = {r["item_id"] for r in closed.collect()}
    # D is 1 s behind B: it still counts toward windows ending after B's time.
    assert items == {"A", "B", "D"}
    d_windows = closed.where("item_id = 'D'").count()
    # Windows starting at or before B - 1 h ended by B's time; 11 of 12 remain.
    assert d_windows == 11
