"""Golden cases for the 'key millis' parser and the word tokenizer."""

from __future__ import annotations

from eventlens.operators.parse import parse_keyed_time_lines
from eventlens.plans.words import tokenize


def test_keyed_time_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, "a 1000 extra"),
            (2, "a"),
            (3, "a 1.5"),
            (4, "k  5"),
            (5, " k 5"),
            (6, "k\t5"),
            (7, "k +5"),
            (8, "k 99999999999999999999"),
            (9, "k -3"),
            (10, "K 7 "),
            (11, ""),
            (12, "   "),
            (13, "k 5\n"),
        ],
        "line_id long, line string",
    )
    got = {r["line_id"]: (r["key"], r["ts_ms"], r["reason"])
           for r in parse_keyed_time_lines(lines).collect()}
    assert got[1] == ("a", 1000, None)
    assert got[2][2] == "fields" and got[3][2] == "time"
    assert got[4][2] == "time"  # fields 'k', '', '5': the second field is empty
    assert got[5][2] == "time"  # fields '', 'k', '5'
    assert got[6][2] == "fields"  # a tab is not a separator
    assert got[7] == ("k", 5, None)
    assert got[8][2] == "time"  # does not fit 64 bits
    assert got[9] == ("k", -3, None)
    assert got[10] == ("K", 7, None)
    assert got[11][2] == "fields" and got[12][2] == "fields"
    assert got[13][2] == "time"


def test_tokenize_golden_cases(spark):
    lines = spark.createDataFrame(
        [(1, "a  b "), (2, " a"), (3, ""), (4, "  "), (5, "a\tb"), (6, "café café\u00a0")],
        "line_id long, line string",
    )
    got = {}
    for r in tokenize(lines).collect():
        got.setdefault(r["line_id"], []).append((r["pos"], r["word"]))
    words = {k: [w for _, w in sorted(v)] for k, v in got.items()}
    assert words[1] == ["a", "", "b"]
    assert words[2] == ["", "a"]
    assert words[3] == [""]
    assert 4 not in words
    assert words[5] == ["a\tb"]
    assert words[6] == ["café", "café\u00a0"]
