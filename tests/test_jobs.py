"""Runnable jobs write what the query functions return; replays change nothing."""

from __future__ import annotations

import os
import tempfile

from eventlens import jobs
from eventlens.plans import behaviour, clicks, keyed_lines, words
from eventlens.sinks.kv import decode, put_if_newer
from eventlens.sinks.latest_table import LatestValueTable
from tests.conftest import rows_of


def test_hot_items_report_from_text_log(spark, sf001, scratch):
    log = os.path.join(scratch, "log")
    spark.read.parquet(f"{sf001}/behavior_lines.parquet").select("line").write.text(log)
    out, bad = os.path.join(scratch, "out"), os.path.join(scratch, "bad")
    jobs.hot_items_report_job(spark, log, out, quarantine=bad, fmt="text")
    # Each report ends in a newline, so reports are separated by an empty line.
    got = sorted(r.value for r in spark.read.text(out).collect() if r.value)
    want = behaviour.hot_items_report(spark, sf001).collect()
    # Each report spans several lines of the text output.
    assert sorted(got) == sorted(line for r in want for line in r["report"].rstrip("\n").split("\n"))
    assert spark.read.parquet(bad).count() == behaviour.behavior_parse_rejects(spark, sf001).count()


def test_parse_behaviors_job_splits_every_line(spark, sf001, scratch):
    out, bad = os.path.join(scratch, "out"), os.path.join(scratch, "bad")
    jobs.parse_behaviors_job(spark, f"{sf001}/behavior_lines.parquet", out, bad)
    assert rows_of(spark.read.parquet(out)) == rows_of(behaviour.parse_behaviors(spark, sf001))
    assert spark.read.parquet(out).count() + spark.read.parquet(bad).count() == 5199


def test_word_count_job_labels_lines(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    jobs.word_count_job(spark, f"{sf001}/word_lines.parquet", out, label="wc", fmt="parquet")
    got = sorted(r.value for r in spark.read.text(out).collect())
    want = sorted(r.text for r in words.word_count_from_file(spark, sf001, label="wc").collect())
    assert got == want and got[0].startswith("wc> ")


def test_keyed_late_routing_job_outputs(spark, sf001, scratch):
    paths = [os.path.join(scratch, p) for p in ("on", "late", "bad")]
    jobs.keyed_late_routing_job(spark, f"{sf001}/keyed_time_lines.parquet", *paths)
    routed = keyed_lines.keyed_late_routing(spark, sf001)
    assert spark.read.parquet(paths[1]).count() == routed.where("is_late").count()
    assert spark.read.parquet(paths[0]).count() == routed.where("not is_late").count()
    assert spark.read.parquet(paths[2]).count() == keyed_lines.keyed_time_parse_rejects(
        spark, sf001).count()


def test_url_upsert_job_is_replay_safe(spark, sf001, scratch):
    table = os.path.join(scratch, "urls")
    feed = f"{sf001}/click_events.parquet"
    jobs.click_url_upsert_job(spark, feed, table, 1, snapshot=f"{sf001}/url_snapshot.parquet")
    first = rows_of(LatestValueTable(spark, table, ["user"], [], ["user", "url", "click_id"]).read())
    jobs.click_url_upsert_job(spark, feed, table, 2)
    again = rows_of(LatestValueTable(spark, table, ["user"], [], ["user", "url", "click_id"]).read())
    assert first == again == rows_of(clicks.click_url_upsert(spark, sf001))


def test_kv_store_never_takes_an_older_value(spark, sf001, scratch):
    # Defined here so that Spark ships the class itself to its workers, which cannot import the tests.
    class FileKeyValueStore:
        """A key-value store over a folder: one JSON file per key, replaced atomically."""

        def __init__(self, root: str) -> None:
            self.root = root
            os.makedirs(root, exist_ok=True)

        def _path(self, key: str) -> str:
            return os.path.join(self.root, key.encode("utf-8").hex() + ".json")

        def get(self, key: str) -> str | None:
            try:
                with open(self._path(key), encoding="utf-8") as fh:
                    return fh.read()
            except FileNotFoundError:
                return None

        def set(self, key: str, value: str) -> None:
            fd, tmp = tempfile.mkstemp(dir=self.root, suffix=".part")
            with os.fdopen(fd, "w", encoding="utf-8") as fh:
                fh.write(value)
            os.replace(tmp, self._path(key))

        def items(self) -> list[tuple[str, str | None]]:
            """All keys with their current values (stamps removed)."""
            out = []
            for name in sorted(os.listdir(self.root)):
                if name.endswith(".json"):
                    key = bytes.fromhex(name[:-5]).decode("utf-8")
                    out.append((key, decode(self.get(key))[0]))
            return out

    root = os.path.join(scratch, "kv")
    jobs.click_kv_job(spark, f"{sf001}/click_events.parquet", lambda: FileKeyValueStore(root))
    store = FileKeyValueStore(root)
    before = store.items()
    assert sorted(before) == sorted(tuple(r) for r in clicks.click_kv_last_value(spark, sf001).collect())
    _, stamp = decode(store.get("user"))
    assert not put_if_newer(store, "user", "older-user", stamp - 1)
    jobs.click_kv_job(spark, f"{sf001}/click_events.parquet", lambda: FileKeyValueStore(root))
    assert store.items() == before


def test_latest_tables_are_replay_safe(spark, sf001, scratch):
    views = os.path.join(scratch, "views")
    jobs.latest_table_job(spark, f"{sf001}/behavior_lines.parquet", views, 1, "views")
    jobs.latest_table_job(spark, f"{sf001}/behavior_lines.parquet", views, 2, "views")
    table = LatestValueTable(spark, views, ["user_id"], [], ["user_id", "item_id", "ts", "line_no"])
    assert rows_of(table.read()) == rows_of(behaviour.latest_view_per_user(spark, sf001))
    assert table.versions() == [1, 2]
    assert table.read(before=2).count() == table.read().count()
