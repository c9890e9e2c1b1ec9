"""Readers for the raw event tables and text logs."""

from eventlens.sources.tables import SCHEMAS, read_table, stream_files, stream_table, table_path
from eventlens.sources.text import numbered_lines, text_lines

__all__ = [
    "SCHEMAS",
    "read_table",
    "stream_files",
    "stream_table",
    "table_path",
    "numbered_lines",
    "text_lines",
]
