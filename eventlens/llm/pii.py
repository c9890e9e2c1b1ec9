"""Personal data in texts: spans proposed by patterns, confirmed by checksums, scored by context.

Regular expressions propose spans; validators confirm them: byte range for
IP addresses, length and the Luhn digit for payment cards, length for phone
numbers, the country's length and the mod-97 remainder for bank accounts (IBAN). Each span starts with a
score for its kind, and words near it that name such data raise the score. A
kind whose pattern alone proves little, such as a nine-digit national number,
counts only with such a word beside it.

The patterns use possessive repeats and start only where a run of characters
starts, so that time stays in proportion to a text's length.

Odd input: null and empty texts have no spans; repeated rows give repeated
results. An input column named ``pii`` is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import let, packed, table, unpacked

#: Characters before and after a span that may hold a context word.
CONTEXT = 40
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a character every match has, its score, and the words that raise it."""

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    bonus: float = 0.3


#: Characters of an account number (IBAN) by country.
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}"
                    for length, countries in ACCOUNTS.items())

KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.7,
         r"(?i)\b(?:e-?mail|mail|contact|write|kontakt|correo|courriel)\b"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, r"(?i)\b(?:ip|host|server|address|login)\b"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", 0.6, r"(?i)\b(?:card|visa|credit|carte|tarjeta|karte|payment)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|t[ée]l[ée]fono?)\b"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", 0.7,
         r"(?i)\b(?:iban|account|bank|konto|cuenta|compte)\b"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]", 0.3,
         r"(?i)\b(?:ssn|social security|national|identity|id number)\b"),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(account: Column) -> Column:
    """Whether the account number leaves the remainder 1: country and check digits last, letters as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0),
                       lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97) == 1


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return _mod97(found) if kind == "iban" else F.lit(True)


def _proposed(text: Column, kind: Kind) -> Column:
    """All leftmost, non-overlapping matches as structs of ``start``, ``end`` (code points, end exclusive) and ``value``.

    The text is split at the matches, so a match starts where the pieces and
    matches before it end.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    lengths = F.transform(F.split(text, kind.pattern, -1), lambda piece: F.length(piece))

    def placed(found: Column, gaps: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))
        steps = F.transform(found, lambda value, i: F.struct(value.alias("value"), F.get(gaps, i).alias("gap")))
        return F.aggregate(steps, start, lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.concat(a["spans"], F.array(F.struct(
                (a["at"] + x["gap"]).alias("start"), (a["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                x["value"].alias("value")))).alias("spans")), lambda a: a["spans"])

    return let(matches, lambda found: let(lengths, lambda gaps: placed(found, gaps)))


def _spans_of(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind whose score, context included, reaches ``MIN_SCORE``."""

    def scored(span: Column) -> Column:
        near = F.concat(
            F.substring(text, F.greatest(span["start"] + 1 - CONTEXT, F.lit(1)), F.least(span["start"], F.lit(CONTEXT))),
            F.lit(" "), F.substring(text, span["end"] + 1, F.lit(CONTEXT)))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), kind.bonus).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        score.alias("score"))

    confirmed = F.filter(_proposed(text, kind), lambda span: _confirmed(kind.name, span["value"]))
    return F.when(text.rlike(kind.hint), F.filter(F.transform(confirmed, scored), lambda span: span["score"] >= MIN_SCORE)
                  ).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def pii_spans(text: Column) -> Column:
    """An array of structs ``kind``, ``start``, ``end`` and ``score``, by kind as listed in ``KINDS``, then by start."""
    return F.concat(*[_spans_of(text, kind) for kind in KINDS])


def find_pii(docs: DataFrame) -> DataFrame:
    """``docs`` (``text``) with the column ``pii``, the spans of personal data in each whole text."""
    found = packed(docs).withColumn("pii", pii_spans(F.coalesce(F.col("row")["text"], F.lit(""))))
    return unpacked(found, docs.columns, pii=F.col("pii"))


def pii_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the number of spans of each basic kind, and all spans as ``kind:start:end``."""
    found = find_pii(table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda name: F.size(F.filter("pii", lambda s: s["kind"] == name)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    basic = [k.name for k in KINDS[:4]]
    return found.select(
        "doc_id", *[count(name).alias(f"n_{name}") for name in basic],
        F.sha2(written(F.filter("pii", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        written(F.col("pii")).alias("spans"))
