"""Sinks: text lines, per-batch files, latest-value tables, key-value stores, fan-out."""

from eventlens.sinks.fanout import fan_out
from eventlens.sinks.files import read_batches, write_batch, write_table, write_text
from eventlens.sinks.kv import put_if_newer, write_latest_values
from eventlens.sinks.latest_table import LatestValueTable

__all__ = [
    "fan_out",
    "read_batches",
    "write_batch",
    "write_table",
    "write_text",
    "put_if_newer",
    "write_latest_values",
    "LatestValueTable",
]
