"""Column expressions shared by the operators: splitting, number checks, rendering."""

from eventlens.functions.render import (
    as_text,
    behavior_text,
    event_text,
    java_double_text,
    labelled,
    pair_text,
    sensor_text,
    utc_text,
)
from eventlens.functions.text import field_count, has_fields, is_signed_long, space_words, to_long

__all__ = [
    "as_text",
    "behavior_text",
    "event_text",
    "java_double_text",
    "labelled",
    "pair_text",
    "sensor_text",
    "utc_text",
    "is_signed_long",
    "space_words",
    "field_count",
    "has_fields",
    "to_long",
]
