"""Ingest jobs stop at files whose own columns are not the table's."""

from __future__ import annotations

import os

import pytest

from eventlens.streaming import jobs

CASES = {
    "ingest_click_events": ("click_events", "bigint click_id, string user, string url, bigint ts_ms"),
    "ingest_int_samples": ("int_samples", "bigint sample_id, string channel, int value, bigint ts_ms"),
    "ingest_sensor_readings": ("sensor_readings", "bigint reading_id, string sensor_id, double temperature, bigint ts_ms"),
}


def _add_file(spark, folder, columns):
    """One more file with a single row of ones, cast to the types in ``columns``."""
    casts = [f"cast(1 as {kind}) as {name}" for kind, name in (c.split() for c in columns.split(", "))]
    spark.sql("select " + ", ".join(casts)).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("job", CASES)
def test_a_file_with_other_columns_fails_the_job(spark, scratch, job):
    table, columns = CASES[job]
    ingest = getattr(jobs, job)
    tables = os.path.join(scratch, "tables")
    folder = os.path.join(tables, f"{table}.parquet")
    _add_file(spark, folder, columns + ", string more")
    work = os.path.join(scratch, "work")
    assert ingest(spark, tables, work).count() == 1

    _add_file(spark, folder, columns.rsplit(", ", 1)[0])
    with pytest.raises(ValueError, match="column ts_ms is missing"):
        ingest(spark, tables, work)

    narrow = os.path.join(scratch, "narrow")
    _add_file(spark, os.path.join(narrow, f"{table}.parquet"), columns.replace("bigint", "int", 1))
    with pytest.raises(ValueError, match="_id is int, not bigint"):
        ingest(spark, narrow, os.path.join(scratch, "other"))
