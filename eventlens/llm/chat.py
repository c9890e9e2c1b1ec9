r"""Chat formatting: one training text for each conversation, with a mask of what to learn from.

The turns of a conversation are collected as structs and sorted. Adjacent turns
of one role share a header, as parts of one turn::

    <turn:user>
    first part<part>second part</turn>
    <turn:assistant>
    answer</turn>

Inside texts and roles the characters ``\``, ``<`` and ``>`` are written as
``\b``, ``\l`` and ``\g``, so no text can hold a control string, whatever it
says, and ``read_turns`` gives back every turn exactly. The loss mask marks the
texts of assistant turns alone, without headers and ends.

Odd input: a null text or role counts as empty; turns with equal numbers are
ordered by role and text, and null numbers come first; repeated rows are
repeated turns; a null conversation id is a conversation of its own. A
conversation exists only through its turns, so an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import let

LEARNT_ROLE = "assistant"
_ESCAPES = (("\\", r"\b"), ("<", r"\l"), (">", r"\g"))


def escape(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _segments(turns: Column) -> Column:
    """Structs ``text`` and ``learnt`` which, put together, are the formatted conversation."""

    def of_turn(turn: Column, i: Column) -> Column:
        follows = (i > 0) & (F.get(turns, i - 1)["role"] == turn["role"])
        goes_on = F.coalesce(F.get(turns, i + 1)["role"] == turn["role"], F.lit(False))
        header = F.when(follows, "").otherwise(F.concat(F.lit("<turn:"), escape(turn["role"]), F.lit(">\n")))
        piece = lambda text, learnt: F.struct(text.alias("text"), learnt.alias("learnt"))
        return F.array(piece(header, F.lit(False)), piece(escape(turn["text"]), turn["role"] == LEARNT_ROLE),
                       piece(F.when(goes_on, "<part>").otherwise("</turn>\n"), F.lit(False)))

    return F.flatten(F.transform(turns, of_turn))


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``segments`` and ``formatted`` for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` holds the loss mask: the formatted text in pieces, each with ``learnt``, true for what to learn from.
    """
    said = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    cut = chats.select("conv_id", _segments(F.col("turns")).alias("segments"))
    return cut.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs ``role`` and ``text``, parts of one turn apart."""

    def parts(turn: Column) -> Column:
        role = unescape(F.regexp_extract(turn, r"\A<turn:([^>]*)>", 1))
        body = F.regexp_replace(turn, r"\A<turn:[^>]*>\n", "")
        return let(role, lambda r: F.transform(
            F.split(body, "<part>"), lambda text: F.struct(r.alias("role"), unescape(text).alias("text"))))

    return F.flatten(F.transform(F.filter(F.split(formatted, "</turn>\n"), lambda turn: turn != ""), parts))


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["learnt"]), lambda s: s["text"]), ""))


def chat_report(turns: DataFrame) -> DataFrame:
    """Digests of each formatted conversation as read back from it: its turns, and what is learnt."""
    read = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                      learnt_text(F.col("segments")).alias("learnt"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
