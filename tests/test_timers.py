"""Timer jobs on hand-worked cases: averages, rising alerts, above-baseline alerts, notices."""

from __future__ import annotations

import pytest

from eventlens.operators.timers import (
    above_baseline_alerts,
    keyed_timer_notices,
    rising_alerts,
    timer_firings,
    timer_totals,
)
from eventlens.operators.watermark import route_late


@pytest.mark.parametrize("bucket_rows", [1, 1000])
def test_timer_average_chain(spark, bucket_rows):
    rows = [("k", 0, 1, 10), ("k", 4000, 2, 20), ("k", 10000, 3, 60), ("k", 35000, 4, 10)]
    df = spark.createDataFrame(rows, "key string, ts long, id long, v long")
    got = timer_totals(df, ["key"], "ts", "id", "v", 10_000, bucket_rows=bucket_rows)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (10000, 30, 2), (20000, 90, 3), (45000, 100, 4)
    ]


SENSORS = [
    # s1: a new timer at the firing instant.
    ("s1", 0, 1.0), ("s1", 400, 2.0), ("s1", 800, 3.0), ("s1", 1400, 4.0),
    # s2: a drop cancels.
    ("s2", 0, 1.0), ("s2", 400, 3.0), ("s2", 800, 2.0),
    # s3: a plateau, and the timer wins a tie with the drop.
    ("s3", 0, 1.0), ("s3", 400, 2.0), ("s3", 800, 2.0), ("s3", 1400, 0.0),
    # s4: a rise below the first reading.
    ("s4", 0, 5.0), ("s4", 400, 1.0), ("s4", 800, 2.0),
]


def _sensor_df(spark):
    rows = [(s, t, i, v) for i, (s, t, v) in enumerate(SENSORS)]
    return spark.createDataFrame(rows, "sensor string, ts long, id long, temp double")


def _alerts(df):
    out = {}
    for r in df.collect():
        out.setdefault(r[0], []).append(r[1])
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("bucket_rows", [1, 3, 1000])
def test_rising_alerts(spark, bucket_rows):
    got = _alerts(rising_alerts(_sensor_df(spark), ["sensor"], "ts", "id", "temp", 1000,
                                bucket_rows=bucket_rows))
    assert got == {"s1": [1400, 2400], "s3": [1400], "s4": [1800]}


def test_above_baseline_alerts(spark):
    got = _alerts(above_baseline_alerts(_sensor_df(spark), ["sensor"], "ts", "id", "temp", 1000))
    assert got == {"s1": [1400, 1800, 2400], "s2": [1400, 1800], "s3": [1400, 1800]}


def test_keyed_timer_notices(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "a", 0), (3, "b", 0)], "id long, key string, t long")
    got = keyed_timer_notices(df, "key", "t", "id").collect()
    assert len([r for r in got if r["kind"] != "timer_fired"]) == 9
    assert sorted((r["key"], r["t"]) for r in got if r["kind"] == "timer_fired") == [("a", 0), ("b", 0)]


@pytest.mark.parametrize("bucket_rows", [1, 2, 1000])
def test_late_routing(spark, bucket_rows):
    rows = [(1, "a", 1000), (2, "a", 5000), (3, "b", 4999), (4, "b", 4998),
            (5, "c", 5000), (6, "a", 2000), (7, "c", 6000)]
    df = spark.createDataFrame(rows, "seq long, key string, ts long")
    got = route_late(df, "seq", "ts", bucket_rows=bucket_rows).orderBy("seq").collect()
    assert [r["watermark_ms"] for r in got] == [None, 999, 4999, 4999, 4999, 4999, 4999]
    assert [r["is_late"] for r in got] == [False, False, False, True, False, True, False]


def _sequential_firings(times, delay):
    """Reference walk: fire before the record at or after the due time, re-arm on it."""
    fires, due = [], None
    for t in sorted(times):
        if due is None:
            due = t + delay
        elif t >= due:
            fires.append(due)
            due = t + delay
    if due is not None:
        fires.append(due)
    return fires


@pytest.mark.parametrize("bucket_rows", [1, 5, 40, 100_000])
def test_timer_firings_match_sequential_walk_on_dense_keys(spark, bucket_rows):
    import random

    rng = random.Random(bucket_rows)
    rows, idx = [], 0
    for key, n, spread in [("hot", 400, 30), ("b", 60, 200), ("c", 1, 10), (None, 20, 50)]:
        t = 0
        for _ in range(n):
            t += rng.randint(0, spread)
            rows.append((key, t, idx))
            idx += 1
            if rng.random() < 0.05:
                rows.append((key, t, idx))  # a second record at the same time
                idx += 1
    df = spark.createDataFrame(rows, "k string, t long, id long")
    got = {}
    for r in timer_firings(df, ["k"], "t", "id", 100, distinct_on=["id"],
                           bucket_rows=bucket_rows).collect():
        got.setdefault(r["k"], []).append(r["due_ms"])
    want = {}
    for key in {r[0] for r in rows}:
        times = [t for k, t, _ in rows if k == key]
        want[key] = _sequential_firings(times, 100)
    assert {k: sorted(v) for k, v in got.items()} == want


def _sequential_alerts(readings, duration):
    """Reference walk of the rising rule over (time, id, value) readings of one key."""
    fires, last, due = [], None, None
    for t, _, v in sorted(readings):
        if due is not None and due <= t:
            fires.append(due)
            due = None
        if last is not None:
            if v < last:
                due = None
            elif v > last and due is None:
                due = t + duration
        last = v
    if due is not None:
        fires.append(due)
    return fires


@pytest.mark.parametrize("bucket_rows", [1, 6, 50, 100_000])
def test_rising_alerts_match_sequential_walk_on_dense_keys(spark, bucket_rows):
    import random

    rng = random.Random(100 + bucket_rows)
    rows, idx = [], 0
    for key, n, spread in [("hot", 500, 300), ("plateau", 200, 400), ("b", 50, 2000), (None, 30, 500)]:
        t, v = 0, 20.0
        for _ in range(n):
            t += rng.randint(0, spread)
            step = rng.choice([0.0, 0.1, 0.1, -0.1]) if key != "plateau" else rng.choice([0.0, 0.1])
            v = round(v + step, 1)
            rows.append((key, t, idx, v))
            idx += 1
    df = spark.createDataFrame(rows, "k string, t long, id long, v double")
    got = {}
    for r in rising_alerts(df, ["k"], "t", "id", "v", 1000, bucket_rows=bucket_rows).collect():
        got.setdefault(r["k"], []).append(r["alert_ms"])
    want = {}
    for key in {r[0] for r in rows}:
        fires = _sequential_alerts([(t, i, v) for k, t, i, v in rows if k == key], 1000)
        if fires:
            want[key] = fires
    assert {k: sorted(v) for k, v in got.items()} == want


@pytest.mark.parametrize("job", [timer_firings, rising_alerts])
def test_keys_with_few_records_share_a_task(spark, job):
    rows = [(f"k{i % 50}", i * 10, i, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v double")
    value = ["v"] if job is rising_alerts else []
    fired = job(df, ["k"], "t", "id", *value, 1000, bucket_rows=100)  # over several times that, but no key is
    assert "InPandas" not in fired._jdf.queryExecution().optimizedPlan().toString()
    assert fired.groupBy("k").count().count() == 50


@pytest.mark.parametrize("bucket_rows", [40, 100_000])
def test_timer_totals_match_sequential_walk(spark, bucket_rows):
    import random

    rng = random.Random(7)
    rows = [(k, rng.randint(0, 60) * 50, i, rng.choice([None, 1, 2, 3])) for i in range(300) for k in ["hot"] * (i < 200) + ["a", None] * (i % 9 == 0)]
    twice = [*rows, *rows[::2]]
    rng.shuffle(twice)
    df = spark.createDataFrame(twice, "k string, t long, id long, v long")
    got = {(r.k, r.due_ms): (r.total, r.n) for r in timer_totals(df, ["k"], "t", "id", "v", 100, ["id"], bucket_rows).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        for due in _sequential_firings(sorted(t for k, t, _, _ in rows if k == key), 100):
            found = [v for k, t, _, v in rows if k == key and t < due and v is not None]
            want[key, due] = (sum(found) if found else None, len(found))
    assert got == want


def test_timer_totals_read_records_of_small_keys_once(spark):
    df = spark.createDataFrame([(f"k{i % 50}", i * 10, i, i) for i in range(500)], "k string, t long, id long, v long")
    plan = timer_totals(df, ["k"], "t", "id", "v", 1000, ["id"])._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1
