"""URL filters: given host and path rules, and rules mined from labelled URLs.

A URL is labelled through the document on its page, if people judged that.
Frequent-pattern mining over the tokens of labelled URLs (host labels and path
segments) finds token combinations that nearly always go with one verdict;
these judge the URLs that no given rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.llm.licenses import LOWER, UPPER
from layerflow.llm.staging import staged

# (verdict, host, path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.95
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Language and key of the document on a page.
DOCUMENT_PATH = r"^/([^/]+)/([0-9]+)(?:\.[a-z]+)?/?$"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest given rule for a host (or one of its subdomains) and path, as struct (size, rule, verdict)."""
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for v, h, p in rules
    ]
    return F.array_max(F.array(*fits))


def url_tokens(host: Column, path: Column) -> Column:
    """Host labels and path segments, each once, marked by where they stand."""
    marked = lambda parts, mark: F.transform(F.array_remove(parts, ""), lambda x: F.concat(F.lit(mark), x))
    return F.array_distinct(F.concat(marked(F.split(host, r"\."), "host:"), marked(F.split(path, "/"), "path:")))


def labelled_urls(pages: DataFrame, documents: DataFrame, labels: DataFrame, url: str = "url") -> DataFrame:
    """Rows (url, verdict) of the pages whose document is labelled.

    The path of a page names its document as ``/<lang>/<doc_id>``; paths that
    name no document of that language give no row.  Good documents that are
    not toxic speak for ``allow``, all others for ``block``.
    """
    path = url_path(F.col(url))
    named = pages.select(
        F.col(url).alias("url"),
        F.regexp_extract(path, DOCUMENT_PATH, 1).alias("lang"),
        F.regexp_extract(path, DOCUMENT_PATH, 2).try_cast("bigint").alias("doc_id"),
    )
    fine = (F.col("quality") > 0) & (F.col("toxic") == 0)
    judged = labels.select("doc_id", F.when(fine, "allow").when(~fine, "block").alias("verdict")).where("verdict IS NOT NULL")
    return named.join(judged, "doc_id").join(documents.select("doc_id", "lang"), ["doc_id", "lang"], "left_semi").select("url", "verdict")


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (tokens, verdict, confidence, support, anchor) from rows (tokens, verdict).

    A rule is dropped when one with fewer of the same tokens gives the same
    verdict.  ``anchor`` is the rule's rarest token, under which it is indexed.
    """
    verdict_mark = "verdict:"
    items = F.array_append(F.col("tokens"), F.concat(F.lit(verdict_mark), "verdict"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(labelled.select(items.alias("items")))
    found = model.associationRules.where(F.col("consequent")[0].startswith(verdict_mark)).select(
        F.sort_array("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence", "support",
    )
    found = staged(found, "url-rules")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    parts = found.select("*", F.explode("tokens").alias("token"))
    # A shorter rule lies under each of its tokens, so a rule meets it through any token they share.
    shorter = parts.select(F.col("tokens").alias("_few"), F.col("verdict").alias("_same"), F.col("token").alias("_token"))
    covered = (
        parts.join(shorter, (F.col("token") == F.col("_token")) & (F.col("verdict") == F.col("_same")))
        .where((F.size("_few") < F.size("tokens")) & (F.size(F.array_except("_few", "tokens")) == 0))
        .select("tokens", "verdict")
    )
    kept = parts.join(covered, ["tokens", "verdict"], "left_anti").join(single, "token")
    return kept.groupBy("tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("anchor"))


def _mined_verdicts(places: DataFrame, labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """What the best matching mined rule says (host, path, _says) of places that no given rule covers."""
    examples = staged(labelled.select(url_tokens(url_host(F.col("url")), url_path(F.col("url"))).alias("tokens"), "verdict"), "url-labels")
    learned = mined_rules(examples, min_support, min_confidence).select(
        F.col("tokens").alias("_needs"), F.struct("confidence", "support", F.col("verdict") == "allow", F.col("verdict").alias("verdict")).alias("_says"), "anchor"
    )
    return (
        places.where("_given IS NULL").select("host", "path", "tokens", F.explode("tokens").alias("anchor"))
        .join(learned, "anchor")
        .where(F.size(F.array_except("_needs", "tokens")) == 0)
        .groupBy("host", "path")
        .agg(F.max("_says").alias("_says"))
    )


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    url: str = "url",
    rules: Sequence[tuple[str, str, str]] = RULES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add host, path, rule and verdict to every row.

    Where no given rule fits, the most confident matching rule mined from
    ``labelled`` (url, verdict) decides (then the better supported one, then
    ``allow``), and ``rule`` stays null; without a match, or without labelled
    URLs, the URL is allowed.  Null or malformed URLs have an empty
    host and path.  Columns of the same names are replaced.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*own, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    # The verdict depends on host and path alone, so each pair is judged once.
    places = split.select("host", "path").distinct()
    places = places.select("*", deciding_rule(F.col("host"), F.col("path"), rules).alias("_given"), url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    places = staged(places, "url-places")
    says = F.lit(None).cast("struct<verdict: string>").alias("_says")
    matched = places.select("host", "path", says).limit(0) if labelled is None else _mined_verdicts(places, labelled, min_support, min_confidence)
    decided = places.join(matched, ["host", "path"], "left").select(
        "host", "path", F.col("_given.rule").alias("rule"),
        F.coalesce(F.col("_given.verdict"), F.col("_says.verdict"), F.lit("allow")).alias("verdict"),
    )
    return split.join(decided, ["host", "path"]).select(*own, "host", "path", "rule", "verdict")
