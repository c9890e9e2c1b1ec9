"""Times at both ends of the range of timestamps, and alerts on skewed keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.functions.render import utc_text
from eventlens.operators.timers import above_baseline_alerts
from eventlens.operators.windows import sliding_counts

EARLIEST_MS, LATEST_MS = -9223372036854000, 9223372036854000


def test_extreme_times_leave_other_windows(spark):
    rows = spark.createDataFrame([(EARLIEST_MS, "a"), (LATEST_MS, "a"), (0, "a")], "t long, k string")
    counted = sliding_counts(rows, F.col("t"), ["k"])
    assert counted.where(F.col("window_start").between("1969-12-31", "1970-01-02")).count() == 12
    assert counted.where(F.unix_millis("window_end") > LATEST_MS).count() == 0


def test_earliest_time_is_rendered(spark):
    times = spark.createDataFrame([(EARLIEST_MS,), (-1,), (0,)], "t long").select(
        utc_text(F.timestamp_millis("t"), "none").alias("text"))
    assert [r.text[-8:] for r in times.collect()] == ["19:59:06", "23:59:59", "00:00:00"]


def test_alerts_need_no_aggregate_after_the_join(spark):
    readings = spark.createDataFrame(
        [(1, "a", 5.0, 10), (2, "a", 6.0, 20), (3, "a", 4.0, 20), (4, "a", 7.0, 20)], "id long, k string, v double, t long")
    alerts = above_baseline_alerts(readings, ["k"], "t", "id", "v", duration_ms=1000)
    assert [tuple(r) for r in alerts.collect()] == [("a", 1020)]
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
