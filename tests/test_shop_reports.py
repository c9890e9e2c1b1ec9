"""Traffic, funnel, next items, visits and searches on small made-up rows, against plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.operators.windows import sliding_visitors
from eventlens.plans import behaviour, shop_reports, visits
from tests.conftest import rows_of

MINUTE = 60_000


def _records(spark, rows):
    """Parsed records of (line_no, user, item, behavior, minute)."""
    frame = spark.createDataFrame(rows, "line_no bigint, user_id string, item_id string, behavior string, minute bigint")
    return frame.withColumn("ts", F.timestamp_seconds(F.col("minute") * 60))


@pytest.mark.parametrize("size, slide", [(60, 5), (10, 10), (12, 3)])
def test_visitors_equal_a_count_in_each_window(spark, size, slide):
    rng = random.Random(size)
    rows = [(rng.choice(["a", "b", "c", "", "hot", "hot", "hot"]), rng.randint(-200, 400)) for _ in range(300)]
    df = spark.createDataFrame(rows, "who string, at bigint")
    got = sliding_visitors(df, F.col("at") * MINUTE, "who", size * MINUTE, slide * MINUTE).select(
        (F.unix_millis("window_start") / MINUTE).cast("int"), "n", "visitors").collect()
    want = []
    for start in range(-300, 500):
        inside = [who for who, at in rows if start <= at < start + size]
        if start % slide == 0 and inside:
            want.append((start, len(inside), len(set(inside))))
    assert sorted(map(tuple, got)) == want


def test_funnel_takes_stages_in_order_whatever_the_lines(spark):
    rows = [
        (1, "u1", "A", "pv", 5), (2, "u1", "A", "cart", 6), (3, "u1", "A", "buy", 7),  # all the way
        (4, "u2", "A", "cart", 1), (5, "u2", "A", "pv", 2), (6, "u2", "A", "buy", 3),  # carted before the view only
        (7, "u3", "A", "buy", 4), (8, "u3", "A", "pv", 4), (9, "u3", "A", "cart", 4),  # all at one time
        (10, "u4", "A", "pv", 1), (11, "u4", "A", "buy", 2), (12, "u4", "A", "cart", 3),  # bought before carting
        (13, "u5", "A", "cart", 1), (14, "u5", "B", "PV", 1),  # never viewed
        (15, "u6", "B", "pv", 3), (16, "u6", "B", "cart", 1), (17, "u6", "B", "cart", 9), (18, "u6", "B", "buy", 5),
    ]
    want = [("A", 4, 3, 2), ("B", 1, 1, 0)]
    assert rows_of(shop_reports.funnel_of(_records(spark, rows))) == want
    again = [(100 - n, *rest) for n, *rest in rows] + [(200 + n, *rest) for n, *rest in rows]
    assert rows_of(shop_reports.funnel_of(_records(spark, again))) == want


def test_funnel_shuffles_one_row_for_the_views_and_purchases_of_a_user(spark):
    records = _records(spark, [(n, "u", "A", b, n % 7) for n in range(30) for b in ("pv", "buy")])
    plan = shop_reports.funnel_of(records)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(item_id" in line]
    assert shuffles and not any("behavior" in line for line in shuffles)


def test_funnel_with_null_and_empty_users_items_and_times(spark):
    rows = [
        (1, None, "A", "pv", 1), (2, None, "A", "cart", 2), (3, None, "A", "buy", 2),  # null is a user like any other
        (4, "", "A", "pv", 1), (5, "", "A", "cart", 0), (6, "", "", "pv", 1), (7, "", None, "pv", 1),
        (8, "u", "A", "pv", None), (9, "u", "A", "cart", 1), (10, "v", "A", "pv", 1), (11, "v", "A", "cart", None),
        (12, "v", "A", "buy", None), (13, "w", "B", "buy", 1), (14, "w", "B", None, 1),
    ]
    want = [("", 1, 0, 0), ("A", 3, 1, 1), (None, 1, 0, 0)]
    assert rows_of(shop_reports.funnel_of(_records(spark, rows))) == want
    assert rows_of(shop_reports.funnel_of(_records(spark, rows[:0]))) == []


@pytest.mark.parametrize("bucket_rows", [7, 1_000_000])
def test_next_items_equal_a_walk_over_each_user(spark, bucket_rows):
    rng = random.Random(3)
    rows = [(n, rng.choice("uvwwww"), rng.choice("ABCD"), "pv", rng.randint(0, 60)) for n in range(200)]
    counts = Counter()
    for user in "uvw":
        items = [r[2] for r in sorted((r for r in rows if r[1] == user), key=lambda r: (r[4], r[0]))]
        counts.update((a, b) for a, b in zip(items, items[1:]) if a != b)
    want = []
    for item in "ABCD":
        ranked = sorted((-n, b) for (a, b), n in counts.items() if a == item)[:3]
        want += [(item, rank, b, -n) for rank, (n, b) in enumerate(ranked, 1)]
    assert rows_of(shop_reports.next_viewed_of(_records(spark, rows), bucket_rows=bucket_rows)) == sorted(want, key=repr)


def _feed(spark, rows):
    return spark.createDataFrame(rows, "click_id bigint, user string, url string, ts_ms bigint")


def test_visits_end_after_half_an_hour_without_a_click(spark):
    feed = _feed(spark, [
        (3, "u", "/c", 3_599_999), (1, "u", None, 0), (2, "u", "/b", 1_799_999), (9, "", "/x", -1), (8, "", "/y", -1_800_001),
        (7, "", "/z", -1),
    ])
    assert rows_of(visits.visits_of(feed)) == [
        ("", -1, -1, 2, "/z", "/x"), ("", -1_800_001, -1_800_001, 1, "/y", "/y"),
        ("u", 0, 1_799_999, 2, None, "/b"), ("u", 3_599_999, 3_599_999, 1, "/c", "/c"),
    ]


def test_long_visit_stays_whole_over_many_slices(spark):
    feed = _feed(spark, [(n, "u", f"/{n}", n * 1_700_000 - 50_000_000) for n in range(100)])
    assert [tuple(r) for r in visits.visits_of(feed).collect()] == [
        ("u", -50_000_000, 99 * 1_700_000 - 50_000_000, 100, "/0", "/99")]


def test_extreme_times_are_far_apart(spark):
    feed = _feed(spark, [(1, "u", "/a", -2**63), (2, "u", "/b", 2**63 - 1), (3, "u", "/c", 2**63 - 2)])
    assert sorted(r["clicks"] for r in visits.visits_of(feed).collect()) == [1, 2]


def test_searches_and_what_they_open(spark):
    feed = _feed(spark, [
        (1, "u", "/SEARCH?Q=Tea+Mug/", 0), (2, "u", "/Product?id=1", 10), (3, "u", "/search?ref=x&q=tea+mug&q=no", 20),
        (4, "u", "/cart", 30), (5, "u", "/search?q=", 40), (6, "u", "/product/", 40 + visits.VISIT_GAP_MS),
        (7, "u", "/search?x=1", 9_000_000), (8, "u", "/search", 9_000_001), (9, "u", None, 9_000_002),
    ])
    assert rows_of(visits.searches_of(feed)) == [("", 1, 0), ("tea mug", 2, 1)]


def test_report_jobs_write_tables_and_a_quarantine(spark, sf001, scratch):
    log, bad = f"{sf001}/behavior_lines.parquet", os.path.join(scratch, "bad")
    for report, plan in [("traffic", shop_reports.site_traffic), ("funnel", shop_reports.purchase_funnel),
                         ("next-items", shop_reports.next_viewed_items)]:
        jobs.shop_report_job(spark, log, os.path.join(scratch, report), bad, report)
        assert rows_of(spark.read.parquet(os.path.join(scratch, report))) == rows_of(plan(spark, sf001))
    assert rows_of(spark.read.parquet(bad)) == rows_of(behaviour.behavior_parse_rejects(spark, sf001))
    for report, plan in [("visits", visits.click_sessions), ("searches", visits.search_outcomes)]:
        jobs.visits_job(spark, f"{sf001}/click_events.parquet", os.path.join(scratch, report), report)
        assert rows_of(spark.read.parquet(os.path.join(scratch, report))) == rows_of(plan(spark, sf001))


def test_late_views_have_a_side_output(spark, sf001, scratch):
    on_time, late = os.path.join(scratch, "on_time"), os.path.join(scratch, "late")
    jobs.late_rows_job(spark, sf001, on_time, late, "views")
    assert rows_of(spark.read.parquet(late).drop("is_late")) == rows_of(behaviour.late_views(spark, sf001))
    both = spark.read.parquet(on_time).count() + spark.read.parquet(late).count()
    assert both == behaviour.filter_page_views(spark, sf001).count()
