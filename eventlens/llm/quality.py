"""Quality rules: fixed limits first, then robust multivariate outliers.

Every text is described by counts (words, symbols, repeated lines, repeated
eight-word windows). Four transformed rates of these counts form a vector, and
the minimum-covariance-determinant (MCD) method estimates the centre and
covariance of the ordinary texts of each language and source: it looks for the
three quarters of the vectors whose covariance has the smallest determinant.
Texts whose Mahalanobis distance from that centre is too large are rejected.

The vectors are whole numbers, so that sums do not depend on the order of rows.
One pass of the method counts and sums vectors by distance class in each
group, which Spark pre-aggregates before its shuffle; a window over the few
hundred classes then gives the moments of the nearest three quarters. No
group's rows meet in one task, however large the group.

Odd input: a null or empty text has no words and fails the fixed limits; null
languages and sources form groups of their own; sources with fewer than
``MIN_GROUP`` texts that pass the fixed limits are judged together with the
other small sources of their language, and where even these are too few, only
the fixed limits apply. Equal rows get equal verdicts. An empty table gives an
empty result. Input columns named like a result column are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import let, packed, settled, table, unpacked, words_of

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

#: Share of each group's vectors that the estimate describes.
COVERAGE = 0.75
#: Concentration steps; each lowers the determinant, and it settles within a few.
STEPS = 4
MIN_GROUP = 50
#: Vector entries are rates times this, rounded.
SCALE = 1000
#: Least standard deviation of each entry, in the same units, so that a source
#: whose texts all lack symbols or repeats does not reject the first one that has some.
FLOORS = (30, 60, 100, 100)
#: Squared distance beyond which a text is an outlier: a normal vector of four
#: entries lies beyond it once in about 10 billion cases. Ordinary text has
#: heavier tails than a normal distribution, hence the wide limit.
MAX_DISTANCE2 = 52.0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters")
_SIZE = 4
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i + 1)]


def _repeat_words(words: Column, width: int) -> Column:
    """How many words lie in windows of ``width`` words, a power of two, that occur twice or more."""

    def marked(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                (x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"]), x["i"])),
            lambda i: i.isNotNull()))
        return let(F.sort_array(repeated), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - at, F.lit(width)))),
            F.lit(0), lambda total, n: total + n))

    def counted(ws: Column) -> Column:
        hashes = F.transform(ws, lambda word: F.xxhash64(word))
        covered = 1
        while covered < width:  # two windows side by side make one of twice the width
            hashes = let(hashes, lambda h, step=covered: F.transform(
                h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))
            covered *= 2
        return F.when(F.size(ws) <= width, F.lit(0)).otherwise(let(
            F.slice(hashes, 1, F.size(ws) - (width - 1)),
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(marked(h))))

    return let(words, counted)


def text_counts(text: Column) -> Column:
    """A struct of the counts in ``COUNTS`` over the whole text; a stutter is a word equal to the one before it."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        _repeat_words(words, REPEAT_WINDOW).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))).cast("long").alias("n_stutters")))


def base_failed(counts: Column) -> Column:
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))


def _vector(counts: Column) -> list[Column]:
    """Mean word length, and the shares of symbols, of repeated lines and stutters, and of repeated windows.

    Logarithm and root make them less skew. Ten ordinary words are added to
    each text, which keeps the rates of short texts from spreading too far.
    """
    words = counts["n_words"] + 10
    entries = [
        F.log((counts["word_chars"] + 50) / words),
        F.sqrt(counts["n_symbols"] / words),
        F.sqrt((counts["n_dup_lines"] + counts["n_stutters"]) / words),
        F.sqrt(counts["n_repeat_words"] / words),
    ]
    return [F.round(e * SCALE).cast("double") for e in entries]


def _chi2_cdf(x: float, even: int) -> float:
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(even // 2))


def _consistency(share: float) -> float:
    """By how much the covariance of the nearest ``share`` of normal vectors falls short of the whole."""
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, _SIZE) < share else (low, middle)
    return share / _chi2_cdf(low, _SIZE + 2)


def _with_factor(moments: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of each group from its sums ``n``, ``s_i`` and ``q_i_j``."""
    grow = _consistency(COVERAGE)
    df = moments.select("lang", "source", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(_SIZE)],
                        *[(grow * (F.col(f"q{i}{j}") / F.col("n") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n") ** 2)
                           + (FLOORS[i] ** 2 if i == j else 0)).alias(f"c{i}{j}") for i, j in _PAIRS])
    for i, j in sorted(_PAIRS, key=lambda p: (p[1], p[0])):
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        df = df.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return df.select("lang", "source", *[f"m{i}" for i in range(_SIZE)], *[f"l{i}{j}" for i, j in _PAIRS])


def _joined(vectors: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """``vectors`` with the columns of their group's row, null groups included."""
    right = groups.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    return vectors.join(right, F.col("lang").eqNullSafe(F.col("group_lang"))
                        & F.col("source").eqNullSafe(F.col("group_source")), how).drop("group_lang", "group_source")


def _measured(vectors: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    """``vectors`` with ``d2``, the squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    df = _joined(vectors, estimates, how)
    for i in range(_SIZE):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        df = df.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    d2 = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, _SIZE)), F.col("z0") * F.col("z0"))
    return df.withColumn("d2", d2).drop(
        *[f"{c}{i}" for c in "mz" for i in range(_SIZE)], *[f"l{i}{j}" for i, j in _PAIRS])


def _first_estimates(vectors: DataFrame) -> DataFrame:
    """Medians and quartile spreads of each entry by itself: a start that outliers cannot move."""
    spread = vectors.groupBy("lang", "source").agg(
        *[F.percentile(f"x{i}", [0.25, 0.5, 0.75]).alias(f"p{i}") for i in range(_SIZE)])
    return spread.select(
        "lang", "source", *[F.col(f"p{i}")[1].alias(f"m{i}") for i in range(_SIZE)],
        *[(F.sqrt(((F.col(f"p{i}")[2] - F.col(f"p{i}")[0]) / 1.349) ** 2 + FLOORS[i] ** 2) if i == j
           else F.lit(0.0)).alias(f"l{i}{j}") for i, j in _PAIRS])


def _concentrated(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the share ``COVERAGE`` of each group's vectors that lie nearest by the old ones."""
    classed = _measured(vectors, estimates).withColumn("class", F.floor(8 * F.log2(F.col("d2") + 0.01)))
    sums = classed.groupBy("lang", "source", "class").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in range(_SIZE)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"q{i}{j}") for i, j in _PAIRS])
    group = Window.partitionBy("lang", "source")
    nearer = group.orderBy("class").rowsBetween(Window.unboundedPreceding, 0)
    totals = ["n", *[f"s{i}" for i in range(_SIZE)], *[f"q{i}{j}" for i, j in _PAIRS]]
    grown = sums.select("lang", "source", "class", F.sum("n").over(group).alias("all"),
                        *[F.sum(c).over(nearer).alias(c) for c in totals])
    reached = grown.where(F.col("n") >= COVERAGE * F.col("all"))
    first = reached.groupBy("lang", "source").agg(F.min_by(F.struct(*totals), "class").alias("t"))
    return _with_factor(first.select("lang", "source", "t.*"))


def estimate_groups(vectors: DataFrame) -> DataFrame:
    """Robust centre and Cholesky factor of every group (``lang``, ``source``) of ``vectors`` (``x0`` to ``x3``)."""
    estimates = settled(_first_estimates(vectors))
    for _ in range(STEPS):
        estimates = settled(_concentrated(vectors, estimates))
    return estimates


def judge(counted: DataFrame) -> DataFrame:
    """Add ``distance2`` and ``outlier`` to rows that have ``lang``, ``source`` and ``counts``.

    ``counted`` is read once for each step of the estimate, so pass a settled table.
    """
    usable = counted.where(~base_failed(F.col("counts")))
    vectors = usable.select("lang", "source", *[x.alias(f"x{i}") for i, x in enumerate(_vector(F.col("counts")))])
    return _judged(counted, *fit(vectors))


def fit(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(groups, estimates)``: each group's pool (its own source, or null with ``pooled``), and the pools' estimates."""
    sizes = settled(vectors.groupBy("lang", "source").count())
    groups = settled(sizes.select("lang", "source", (F.col("count") < MIN_GROUP).alias("pooled")))
    pools = _pooled(vectors, groups)
    enough = _pooled(sizes, groups).groupBy("lang", "source").agg(F.sum("count").alias("n")).where(
        F.col("n") >= MIN_GROUP).drop("n")
    return groups, estimate_groups(_joined(pools, settled(enough), "inner"))


def _pooled(df: DataFrame, groups: DataFrame) -> DataFrame:
    """``df`` with the source as a struct, the same one for all small sources of a language."""
    own = F.struct(F.coalesce("pooled", F.lit(True)).alias("pooled"),
                   F.when(~F.coalesce("pooled", F.lit(True)), F.col("source")).alias("name"))
    return _joined(df, groups, "left").withColumn("source", own).drop("pooled")


def _judged(counted: DataFrame, groups: DataFrame, estimates: DataFrame) -> DataFrame:
    vectors = counted.select("*", *[x.alias(f"x{i}") for i, x in enumerate(_vector(F.col("counts")))])
    measured = _measured(_pooled(vectors, groups), estimates, "left")
    return measured.withColumn("outlier", F.coalesce(F.col("d2") > MAX_DISTANCE2, F.lit(False))).drop(
        *[f"x{i}" for i in range(_SIZE)])


def _counted(docs: DataFrame) -> DataFrame:
    """Packed rows with ``lang``, ``source`` and ``counts``; a missing column counts as null.

    The counts come out of an ``explode``, which filters do not pass, so that each text is counted once.
    """
    field = lambda name: F.col("row")[name] if name in docs.columns else F.lit(None)
    return packed(docs).select("row", field("lang").cast("string").alias("lang"),
                               field("source").cast("string").alias("source"),
                               F.explode(F.array(text_counts(field("text").cast("string")))).alias("counts"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source``) that pass the fixed limits and are no outliers.

    The texts are read twice, for the estimates and for the verdicts, which costs less than to shuffle them.
    """
    counted = _counted(docs)
    narrow = settled(counted.where(~base_failed(F.col("counts"))).select(
        "lang", "source", *[x.alias(f"x{i}") for i, x in enumerate(_vector(F.col("counts")))]))
    judged = _judged(counted.where(~base_failed(F.col("counts"))), *fit(narrow))
    return unpacked(judged.where(~F.col("outlier")), docs.columns)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document: ``kept`` is false where a fixed limit fails or the text is an outlier."""
    docs = table(spark, tables_dir, "documents")
    counted = settled(docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("counts")))
    return judge(counted).select(
        "doc_id", *[F.col("counts")[c].alias(c) for c in COUNTS], base_failed(F.col("counts")).alias("base_failed"),
        (~base_failed(F.col("counts")) & ~F.col("outlier")).alias("kept"), F.col("d2").alias("distance2"))
