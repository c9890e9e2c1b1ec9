"""The bucketed prefix scan against a sequential model, with buckets forced small."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.scan import running_aggregates
from eventlens.plans import clicks, reference_sql, samples, sensors, words
from tests.conftest import assert_same


def _model(rows, exclusive):
    """Sequential reference: walk each key's rows in order and keep running values."""
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0] or "", r[0] is None, r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for key_rows in by_key.values():
        vals = []
        for i, (k, o1, o2, v) in enumerate(key_rows):
            seen = vals if exclusive else vals + [v]
            nn = [x for x in seen if x is not None]
            out[(o1, o2)] = (
                sum(nn) if nn else None,
                len(nn),
                min(nn) if nn else None,
                max(nn) if nn else None,
                key_rows[i - 1][3] if i > 0 else None,
                key_rows[i + 1][3] if i + 1 < len(key_rows) else None,
            )
            vals.append(v)
    return out


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("bucket_rows", [1, 7, 1000])
def test_scan_matches_sequential_model(spark, exclusive, bucket_rows):
    rng = random.Random(bucket_rows * 2 + exclusive)
    rows = []
    for i in range(300):
        key = rng.choice(["hot", "hot", "hot", "a", "b", None])
        value = None if rng.random() < 0.1 else rng.randint(-50, 50)
        rows.append((key, rng.randint(0, 40), i, value))
    # Exact copies of some rows: removed by distinct_on.
    copies = rng.sample(rows, 30)
    df = spark.createDataFrame(rows + copies, "k string, o1 long, o2 long, v long")
    got = running_aggregates(
        df,
        ["o1", "o2"],
        {
            "s": ("sum", "v"),
            "c": ("count", "v"),
            "lo": ("min", "v"),
            "hi": ("max", "v"),
            "p": ("prev", "v"),
            "nx": ("next", "v"),
        },
        ["k"],
        exclusive=exclusive,
        distinct_on=["o2"],
        bucket_rows=bucket_rows,
    ).collect()
    model = _model(rows, exclusive)
    assert len(got) == len(rows)
    for r in got:
        assert (r["s"], r["c"], r["lo"], r["hi"], r["p"], r["nx"]) == model[(r["o1"], r["o2"])]


SMALL = {
    "running_word_count": words.running_word_count,
    "per_user_running_clicks": clicks.per_user_running_clicks,
    "click_late_routing": clicks.click_late_routing,
    "sample_running_totals": samples.sample_running_totals,
    "running_stats": samples.running_stats,
    "channel_running_stats": samples.channel_running_stats,
    "channel_timer_average": samples.channel_timer_average,
    "sensor_running_stats": sensors.sensor_running_stats,
    "sensor_rising_alerts": sensors.sensor_rising_alerts,
    "sensor_timer_average": sensors.sensor_timer_average,
    "sensor_late_routing": sensors.sensor_late_routing,
}


@pytest.mark.parametrize("name", sorted(SMALL))
def test_jobs_match_reference_sql_with_many_buckets(spark, sf01, name):
    job = SMALL[name](spark, sf01, bucket_rows=97)
    assert_same(job, sf01, reference_sql(name))


def test_tasks_of_a_global_scan_do_not_grow_with_the_input(spark, monkeypatch):
    monkeypatch.setattr("eventlens.operators.scan.TASK_ROWS", 100)
    scanned = running_aggregates(spark.range(5000), ["id"], {"n": ("count", "id")})
    assert scanned.where("n != id + 1").count() == 0
    largest = scanned.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest <= 500  # 50 buckets; a few may share a task
