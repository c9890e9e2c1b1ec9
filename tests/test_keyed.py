"""Generic keyed operators agree with the specialised jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.operators.keyed import keyed_reduce
from eventlens.plans import samples, sensors
from tests.conftest import rows_of


@pytest.mark.parametrize("bucket_rows", [50, 10_000_000])
def test_keyed_reduce_matches_running_totals(spark, sf01, bucket_rows):
    folded = samples.channel_rolling_fold(spark, sf01, bucket_rows=bucket_rows)
    totals = samples.channel_running_totals(spark, sf01)
    stats = samples.channel_running_stats(spark, sf01)
    want = totals.join(stats.select("sample_id", "max_value"), "sample_id").select(
        "sample_id", "channel", "total", "n", F.col("max_value").cast("bigint"))
    assert rows_of(folded) == rows_of(want)


def test_keyed_process_matches_segmented_alerts(spark, sf01):
    by_processor = sensors.rising_alerts_by_processor(spark, sf01)
    segmented = sensors.sensor_rising_alerts(spark, sf01)
    assert rows_of(by_processor) == rows_of(segmented)


def test_any_function_folds_in_order(spark):
    rows = spark.createDataFrame([(i, "a", float(i)) for i in range(1, 7)] + [(7, None, 3.0)], "id long, k string, v double")
    halved = keyed_reduce(rows, ["k"], ["id"], ["v"], lambda acc, new: ((acc[0] + new[0]) / 2,), bucket_rows=2)
    found = {r.id: r.v_acc for r in halved.collect()}
    assert found[6] == pytest.approx(5.03125) and found[7] == 3.0
