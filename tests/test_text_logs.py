"""Text logs keep the order of their files, and each line is split once."""

from __future__ import annotations

import os

from eventlens import jobs
from eventlens.plans import clicks, sensors
from eventlens.sources.text import text_lines


def test_lines_follow_file_names_not_sizes(spark, scratch):
    want = [f"a{i}" for i in range(5)] + [f"b{i}" for i in range(50_000)] + ["c"]
    for name, lines in (("1.log", want[:5]), ("2.log", want[5:-1]), ("3.log", want[-1:])):
        with open(os.path.join(scratch, name), "w") as out:
            out.write("\n".join(lines) + "\n")
    found = text_lines(spark, scratch).orderBy("line_no").collect()
    assert [r.line for r in found] == want
    assert len({r.line_no for r in found}) == len(want)


def test_late_rows_have_their_own_output(spark, sf001, scratch):
    for kind, routed in (("clicks", clicks.click_late_routing), ("sensors", sensors.sensor_late_routing)):
        on_time, late = os.path.join(scratch, kind), os.path.join(scratch, f"{kind}-late")
        jobs.late_rows_job(spark, sf001, on_time, late, kind)
        want = routed(spark, sf001)
        assert spark.read.parquet(late).count() == want.where("is_late").count() > 0
        assert spark.read.parquet(on_time).count() == want.where("not is_late").count()
