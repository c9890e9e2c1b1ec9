"""Plan checks: stateless steps stay in the JVM and no step funnels rows into one task."""

from __future__ import annotations

import pytest

from eventlens.plans import behaviour, clicks, keyed_lines, samples, sensors, words

JOBS = {
    "hot_items": behaviour.hot_items,
    "sliding_item_counts": behaviour.sliding_item_counts,
    "hot_items_report": behaviour.hot_items_report,
    "late_views": behaviour.late_views,
    "hot_items_closed_windows": behaviour.hot_items_closed_windows,
    "running_word_count": words.running_word_count,
    "sample_running_totals": samples.sample_running_totals,
    "running_stats": samples.running_stats,
    "channel_running_stats": samples.channel_running_stats,
    "click_late_routing": clicks.click_late_routing,
    "per_user_running_clicks": clicks.per_user_running_clicks,
    "hot_urls": clicks.hot_urls,
    "sensor_running_stats": sensors.sensor_running_stats,
    "sensor_latest_reading": sensors.sensor_latest_reading,
    "keyed_late_routing": keyed_lines.keyed_late_routing,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_partition(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert "EvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-bucket totals of a running scan (one row per bucket) may
            # meet in one partition, never the rows themselves.
            below = "\n".join(lines[i + 1:i + 8])
            assert "Aggregate(keys=[_scan_bucket" in below, below


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(clicks.click_late_routing(spark, sf001))
    scans = [part.split("]")[0] for part in plan.split("FileScan parquet")[1:]]
    assert scans and all("user" not in s and "url" not in s for s in scans)
    plan = _plan(samples.sample_running_totals(spark, sf001))
    scans = [part.split("]")[0] for part in plan.split("FileScan parquet")[1:]]
    assert scans and all("channel" not in s and "ts_ms" not in s for s in scans)


def test_running_scan_reuses_its_exchange(spark, sf001):
    df = samples.channel_running_totals(spark, sf001)
    df.collect()
    assert "ReusedExchange" in _plan(df)
