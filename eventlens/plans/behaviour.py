"""Jobs over the shop's behaviour log (``behavior_lines``).

The log is headerless CSV, ``user_id,item_id,category_id,behavior,seconds``,
one row per line with its arrival position ``line_no``. Every job starts from
the same parse (``parsed_behaviors``), so valid records and the quarantine are
always complementary. Page views are records whose behaviour is exactly
``pv``; they are filtered before any event time is assigned, so only views
move time forward.

Each function takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.render import behavior_text, utc_text
from eventlens.operators.parse import (
    BEHAVIOR_COLUMNS,
    is_behavior,
    parse_behavior_lines,
    rejected_rows,
    valid_rows,
)
from eventlens.operators.scan import DEFAULT_BUCKET_ROWS, running_aggregates
from eventlens.operators.windows import (
    FIVE_MINUTES_MS,
    HOUR_MS,
    panes_to_windows,
    sliding_counts,
    split_pane_counts,
    top_in_sliding_windows,
    top_in_windows,
)
from eventlens.sources.tables import parts_of, read_table

TOP_N = 3


def parsed_behaviors(spark: SparkSession, tables_dir: str, fail_fast: bool = False) -> DataFrame:
    """Every line of the log with its parsed fields and rejection reason (null when valid)."""
    return parse_behavior_lines(read_table(spark, tables_dir, "behavior_lines"), fail_fast)


def parse_behaviors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed behaviour records, one per valid line, repeated texts included."""
    return valid_rows(parsed_behaviors(spark, tables_dir), BEHAVIOR_COLUMNS)


def behavior_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: ``line_no, line, reason`` of every line that does not parse."""
    return rejected_rows(parsed_behaviors(spark, tables_dir), "line_no")


def filter_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose behaviour is exactly ``pv`` (``PV``, `` pv`` are not views)."""
    return page_views_of(parse_behaviors(spark, tables_dir))


def page_views_of(records: DataFrame) -> DataFrame:
    """Page views among parsed records; works on batch and streaming frames alike."""
    return records.where(is_behavior("pv"))


def render_behavior_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as ``UserBehavior{userID='U', itemId='I', ...}``."""
    records = parse_behaviors(spark, tables_dir)
    return records.select(
        "line_no",
        behavior_text(F.col("user_id"), F.col("item_id"), F.col("category_id"),
                      F.col("behavior"), F.col("ts")).alias("text"),
    )


def _parts(spark: SparkSession, tables_dir: str) -> int:
    return parts_of(read_table(spark, tables_dir, "behavior_lines", spread=False))


def _view_ms(df: DataFrame) -> DataFrame:
    return df.withColumn("ts_ms", F.unix_millis("ts"))


def sliding_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View count of every item in every one-hour window sliding by five minutes."""
    views = _view_ms(filter_page_views(spark, tables_dir)).select("ts_ms", "item_id")
    return sliding_counts(
        views, F.col("ts_ms"), ["item_id"], HOUR_MS, FIVE_MINUTES_MS, "views", _parts(spark, tables_dir))


def hot_items(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most-viewed items per sliding window, ties to the smaller item id."""
    return hot_items_of(filter_page_views(spark, tables_dir), n, _parts(spark, tables_dir))


def hot_items_of(views: DataFrame, n: int = TOP_N, parts: int | None = None) -> DataFrame:
    """Top ``n`` items per sliding window of parsed page views (``item_id``, ``ts``)."""
    timed = _view_ms(views).select("ts_ms", "item_id")
    ranked = top_in_sliding_windows(timed, F.col("ts_ms"), ["item_id"], "views", ["item_id"], n, parts)
    return ranked.select("window_start", "window_end", "rank", "item_id", "views")


def approx_sliding_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window item view counts for very large logs.

    The stated error budget (an over-count of at most 0.1 % of the window's
    views, never an under-count) is met with zero error: pane counting keeps
    exact per-item counters whose number grows with distinct items per five
    minutes, not with the log, so no sketch is needed to bound memory.
    """
    return sliding_item_counts(spark, tables_dir)


def approx_hot_items(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top items per window for very large logs; exact, hence within any stated error."""
    return hot_items(spark, tables_dir, n)


def hot_categories(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most-viewed categories per sliding window (the empty category counts)."""
    views = _view_ms(filter_page_views(spark, tables_dir)).select("ts_ms", "category_id")
    ranked = top_in_sliding_windows(
        views, F.col("ts_ms"), ["category_id"], "views", ["category_id"], n, _parts(spark, tables_dir))
    return ranked.select("window_start", "window_end", "rank", "category_id", "views")


def hot_items_by_behavior(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top items per sliding window for each behaviour verbatim (``pv``, ``cart``, ``PV``...)."""
    records = _view_ms(parse_behaviors(spark, tables_dir)).select("ts_ms", "behavior", "item_id")
    ranked = top_in_sliding_windows(
        records, F.col("ts_ms"), ["behavior", "item_id"], "events", ["item_id"], n, _parts(spark, tables_dir))
    return ranked.select("window_start", "window_end", "behavior", "rank", "item_id", "events")


def hot_items_report(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """One printable top-N report per window.

    The report is a rule of 39 dashes, ``window S~E`` and ``top r: item I, views V``
    per rank, each line ending in a newline; bounds are UTC with the
    millisecond fraction trimmed (``2026-02-02 00:05:00.0``).
    """
    return render_hot_items(hot_items(spark, tables_dir, n))


def render_hot_items(ranked: DataFrame) -> DataFrame:
    """Render ``window_start, window_end, rank, item_id, views`` rows as one report per window.

    A window holds at most ``n`` ranked rows here, so collecting them per window
    is bounded by the ranking, not by the data.
    """
    line = F.format_string(
        "top %d: item %s, views %d", F.col("rank"), F.col("item_id"), F.col("views")
    )
    grouped = ranked.groupBy("window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line")))).alias("lines")
    )
    header = F.concat(
        F.lit("-" * 39 + "\n"),
        F.lit("window "),
        utc_text(F.col("window_start")),
        F.lit("~"),
        utc_text(F.col("window_end")),
        F.lit("\n"),
    )
    body = F.array_join(F.transform("lines", lambda x: F.concat(x["line"], F.lit("\n"))), "")
    return grouped.select("window_start", "window_end", F.concat(header, body).alias("report"))


def view_watermarks(
    spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Page views in arrival order with the largest earlier view time ``prev_max_ms``.

    ``prev_max_ms`` is null for the first view; the event-time watermark in
    force when a view arrives is ``prev_max_ms - 1`` (no allowed delay).
    """
    views = _view_ms(filter_page_views(spark, tables_dir)).select(
        "line_no", "item_id", "ts", "ts_ms"
    )
    return running_aggregates(
        views, ["line_no"], {"prev_max_ms": ("max", "ts_ms")}, exclusive=True,
        bucket_rows=bucket_rows,
        bounds_from=read_table(spark, tables_dir, "behavior_lines", spread=False),
    )


def view_late_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page view with the watermark it met (null for the first) and whether it is behind it."""
    watermark = F.col("prev_max_ms") - F.lit(1)
    return view_watermarks(spark, tables_dir).select(
        "line_no", "item_id", "ts", F.timestamp_millis(watermark).alias("watermark"),
        F.coalesce(F.col("ts_ms") < watermark, F.lit(False)).alias("is_late"),
    )


def late_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views behind the watermark (the window job's silently dropped rows), as a side table."""
    return view_late_routing(spark, tables_dir).where("is_late").drop("is_late")


def hot_items_closed_windows(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top items per window where a view skips windows the watermark has already closed.

    A view counts toward window ``[start, end)`` only when ``end`` is after the
    largest earlier view time ``M``, i.e. only windows whose first pane is
    ``> (M - size) / slide`` are counted. Views are grouped by pane and first
    counted pane before expansion, so on-time views still share one counter.
    """
    marked = view_watermarks(spark, tables_dir)
    first_pane = F.when(
        F.col("prev_max_ms").isNull(), F.lit(None).cast("long")
    ).otherwise(
        F.floor((F.col("prev_max_ms") - F.lit(HOUR_MS)) / F.lit(FIVE_MINUTES_MS)).cast("long") + 1
    )
    parts = _parts(spark, tables_dir)
    timed = marked.select("ts_ms", F.coalesce(first_pane, F.lit(-(2**62))).alias("first_pane"), "item_id")
    panes = split_pane_counts(timed, F.col("ts_ms"), ["first_pane", "item_id"], FIVE_MINUTES_MS, parts, "views")
    counts = panes_to_windows(panes, ["item_id"], HOUR_MS, FIVE_MINUTES_MS, "views", "first_pane", parts)
    ranked = top_in_windows(counts, ["window_start"], "views", ["item_id"], n)
    return ranked.select("window_start", "window_end", "rank", "item_id", "views")


def latest_view_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest page view by arrival (greatest ``line_no``), as a latest-value table."""
    views = filter_page_views(spark, tables_dir)
    latest = views.groupBy("user_id").agg(
        F.max_by(F.struct("item_id", "ts", "line_no"), F.col("line_no")).alias("v")
    )
    return latest.select("user_id", "v.item_id", "v.ts", "v.line_no")

