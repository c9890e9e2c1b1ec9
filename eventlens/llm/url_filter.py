"""URL filter: allow and block rules, and block decisions that reach aliases.

A rule names a host and the start of a path; it fits that host and all its
subdomains, and the longest fitting rule decides. Pages that no rule fits take
the decision of their aliases. Aliases are the connected components over
redirects (``refresh`` tags), canonical links, and URLs that differ only in
scheme, port, fragment, tracking parameters, a ``www.`` or ``m.`` in front or a
slash at the end. An alias that a rule allows comes before any that a rule
blocks, and a page that no rule reaches is allowed.

Odd input: a null URL, and one without ``://``, has an empty host and path and
is allowed; repeated rows give repeated results; a link to a page that is not
in the table still joins the pages that point to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import let, packed, table, unpacked
from eventlens.llm.components import connected_components


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only tell where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?"


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """The form that URLs of one page share, or null where there is no host."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"\A(?:www|m)\.", ""), r":(?:80|443)\z", "")
    query = F.rtrim(F.regexp_replace(F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), TRACKING, ""), F.lit("&"))
    return let(F.struct(host.alias("host"), F.rtrim(path_of(url), F.lit("/")).alias("path"), query.alias("query")), lambda p: F.when(
        p["host"] != "", F.concat(F.lit("http://"), p["host"], p["path"], F.when(p["query"] != "", "?").otherwise(""), p["query"])))


def _attribute(tag: Column, name: str) -> Column:
    """The value of an attribute, or "" where the tag has none."""
    value = F.regexp_extract(tag, rf"""(?is)[\s"'/]{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return F.btrim(value, F.lit(" \t\r\n\"'"))


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments followed."""
    none = F.array().cast("array<string>")
    return F.array_join(F.aggregate(F.split(path, "/"), none, lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(part)))), "/")


def resolved(target: Column, url: Column) -> Column:
    """The absolute URL that ``target`` stands for on the page ``url``."""
    origin = F.regexp_extract(url, r"\A[^/?#]*://[^/?#]*", 0)
    folder = F.concat(F.regexp_extract(path_of(url), r"(?s)\A(.*)/", 1), F.lit("/"))
    path, rest = F.regexp_extract(target, r"(?s)\A[^?#]*", 0), F.regexp_extract(target, r"(?s)\A[^?#]*(.*)", 1)
    return F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target).when(
        target.startswith("//"), F.concat(F.regexp_extract(url, r"\A[^/?#]*:", 0), target)).when(
        target.startswith("/"), F.concat(origin, _without_dots(path), rest)).when(
        path == "", F.concat(origin, path_of(url), rest)).otherwise(
        F.concat(origin, _without_dots(F.concat(folder, path)), rest))


def linked_urls(html: Column, url: Column) -> Column:
    """The absolute URLs that a page redirects to or names as its canonical form."""
    tags = F.regexp_extract_all(html, F.lit(r"""(?i)<(?:meta|link)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""), F.lit(0))
    refresh = lambda tag: F.regexp_extract(_attribute(tag, "content"), (
        r"""(?is)\A(?:[0-9.]+\s*[;,\s]\s*(?:url\s*=\s*)?+|url\s*=\s*)["']?\s*([^"'\s][^"']*)"""), 1)
    target = lambda tag: F.when(
        tag.rlike(r"(?i)\A<meta") & (F.lower(_attribute(tag, "http-equiv")) == "refresh"), refresh(tag)).when(
        tag.rlike(r"(?i)\A<link") & _attribute(tag, "rel").rlike(r"(?i)(?:\A|\s)canonical(?:\s|\z)"), _attribute(tag, "href"))
    found = F.filter(F.transform(tags, target), lambda t: t != "")
    return F.when(html.rlike("(?i)canonical|http-equiv"), F.transform(found, lambda t: resolved(t, url)))


def alias_edges(pages: DataFrame) -> DataFrame:
    """``a`` and ``b``: canonical forms of pages (``url``, ``html``) that are one page by redirect or canonical link."""
    linked = pages.select("url", F.explode(linked_urls(F.col("html"), F.col("url"))).alias("target")).select(
        canonical(F.col("url")).alias("a"), canonical(F.col("target")).alias("b"))
    return linked.where(F.col("a") != F.col("b"))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """A struct with ``name`` and ``verdict`` of the longest fitting rule, or null; of equals, one that allows."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "allow"))
    listed = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in (
        ("name", r.name), ("verdict", r.verdict), ("host", r.host), ("path", r.path))]) for r in ordered])
    fits = lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"])
    return F.get(F.filter(listed, fits), 0)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` (``url``, and ``html`` where there is one) with ``host``, ``path``, ``rule`` and ``verdict``."""
    url = F.col("row")["url"]
    judged = packed(pages).withColumns({"host": host_of(url), "path": path_of(url), "form": canonical(url)}).withColumn(
        "fit", fitting_rule(F.col("host"), F.col("path"), rules))
    html = F.col("html") if "html" in pages.columns else F.lit(None).cast("string").alias("html")
    groups = connected_components(alias_edges(pages.select("url", html)))
    forms = judged.where(F.col("form").isNotNull()).groupBy("form").agg(
        F.coalesce(F.bool_or(F.col("fit.verdict") == "allow"), F.lit(False)).alias("allowed"),
        F.coalesce(F.bool_or(F.col("fit.verdict") == "block"), F.lit(False)).alias("blocked"))
    grouped = forms.join(groups.withColumnRenamed("node", "form"), "form", "left").withColumn(
        "component", F.coalesce("component", "form"))
    decided = grouped.groupBy("component").agg((F.bool_or("blocked") & ~F.bool_or("allowed")).alias("block_aliases"))
    blocked = grouped.join(decided.where("block_aliases"), "component").select("form", "block_aliases")
    verdict = F.coalesce(F.col("fit.verdict"), F.when(F.col("block_aliases"), "block"), F.lit("allow"))
    return unpacked(judged.join(blocked, "form", "left"), pages.columns, host=F.col("host"), path=F.col("path"),
                    rule=F.col("fit.name"), verdict=verdict)


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
