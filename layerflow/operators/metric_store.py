"""Quality metrics of a growing table, kept between audits.

Every metric of the suite is a ratio of two counts, and counts of new rows can
be added to those of older ones.  An audit therefore saves, per rule, what the
new data files of the table add to both counts; for uniqueness it also saves
how often each key occurs, since a new row can end the uniqueness of an old
one.  The next audit reads only files that were written since.

A store is a folder.  Each audit adds one folder of entries and then a commit
row that names it, so an interrupted audit leaves the store as it was.  Audits
of one table must not run at the same time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.quality import Rule, any_not_null, rule_terms, unique_keys
from layerflow.session import stored_once, work_path
from layerflow.sources.tables import partition_values, path_exists

# One entry is a data file already counted, a rule's two counts, or a key's occurrences (in num).
ENTRY_SCHEMA = "rule string, key array<string>, file string, num bigint, den bigint, part string"
COMMIT_SCHEMA = "number int, folder string, whole boolean"
# After this many audits the entries are added up into one folder.
MERGE_AFTER = 20


def rule_identity(rule: Rule) -> str:
    """What a rule measures, whatever its name, level and threshold."""
    return json.dumps([rule.constraint_kind, rule.column_name, rule.argument])


def _commits(spark: SparkSession, store: str) -> list:
    """The commits that make up the store now: the last whole one and those after it."""
    if not path_exists(spark, f"{store}/commits"):
        return []
    rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{store}/commits").orderBy("number").collect()
    start = max(i for i, r in enumerate(rows) if r["whole"])
    return rows[start:]


def _no_entries(spark: SparkSession) -> DataFrame:
    """No entries at all; the limit lets Spark see that before it runs, and leave out joins with them."""
    return spark.createDataFrame([], ENTRY_SCHEMA).limit(0)


def _entries(spark: SparkSession, store: str, commits: list) -> DataFrame:
    if not commits:
        return _no_entries(spark)
    stored = spark.read.schema(ENTRY_SCHEMA).option("basePath", store).parquet(*[f"{store}/{c['folder']}" for c in commits])
    return stored.drop("audit")


def _key_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """How often each key of every uniqueness rule occurs: (rule, key, n)."""
    out = df.sparkSession.createDataFrame([], "rule string, key array<string>, n bigint")
    for key, positions in unique_keys(rules).items():
        counts = df.where(any_not_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        values = F.array(*[F.col(c).cast("string") for c in key]).alias("key")
        for identity in sorted({rule_identity(rules[p]) for p in positions}):
            out = out.unionByName(counts.select(F.lit(identity).alias("rule"), values, "n"))
    return out


def added_counts(df: DataFrame, rules: Sequence[Rule], keys: DataFrame, known: DataFrame) -> DataFrame:
    """What the rows of ``df`` add to each rule's counts: (rule, alone, num, den).

    ``alone`` is the numerator over these rows only, ``num`` what they add to
    it on top of the ``known`` entries; they differ for uniqueness alone, where
    ``num`` can be negative.  ``keys`` are the key counts of ``df``.
    """
    out = df.sparkSession.createDataFrame([], "rule string, alone bigint, num bigint, den bigint")
    terms = {rule_identity(r): t for r in rules if (t := rule_terms(df, r)) is not None}
    if terms:
        pairs = [a for i, (num, den) in enumerate(terms.values()) for a in (num.alias(f"_n{i}"), den.alias(f"_d{i}"))]
        rows = [
            F.struct(F.lit(identity).alias("rule"), F.col(f"_n{i}").alias("alone"), F.col(f"_n{i}").alias("num"), F.col(f"_d{i}").alias("den"))
            for i, identity in enumerate(terms)
        ]
        out = out.unionByName(df.agg(*pairs).select(F.inline(F.array(*rows))))
    # Only the known keys that come again are added up.
    met = known.where("part = 'key'").join(keys.select("rule", "key"), ["rule", "key"], "left_semi")
    before = met.groupBy("rule", "key").agg(F.sum("num").alias("before"))
    counted = keys.join(before, ["rule", "key"], "left").fillna(0, ["before"])
    single = lambda n: (n == 1).cast("bigint")
    return out.unionByName(
        counted.groupBy("rule").agg(
            F.sum(single(F.col("n"))).alias("alone"),
            F.sum(single(F.col("before") + F.col("n")) - single(F.col("before"))).alias("num"),
            F.sum("n").alias("den"),
        )
    )


def save_metrics(table: DataFrame, root: str, rules: Sequence[Rule], store: str) -> int:
    """Bring the store up to date with a table; return how many data files were read.

    ``table`` is a plain scan of the Parquet files under ``root``.  If files
    counted earlier are gone, or a rule is new, all files are counted afresh.
    """
    spark = table.sparkSession
    commits = _commits(spark, store)
    known = _entries(spark, store, commits)
    files = set(table.inputFiles())
    counted = {r["file"] for r in known.where("part = 'file'").select("file").collect()} if commits else set()
    measured = {r["rule"] for r in known.where("part = 'total'").select("rule").distinct().collect()} if commits else set()
    whole = not commits or not counted <= files or not {rule_identity(r) for r in rules} <= measured
    if whole:
        counted, known = set(), _no_entries(spark)
    fresh = sorted(files - counted)
    if commits and not whole and not fresh:
        return 0
    rows = table
    if counted:
        reader = spark.read.schema(table.schema).option("basePath", root)
        rows = partition_values(reader.parquet(*[unquote(f) for f in fresh]), root)
    merge = not whole and len(commits) >= MERGE_AFTER
    folder = f"audit={uuid.uuid4().hex}"
    none = lambda kind: F.lit(None).cast(kind)
    # There can be as many keys as rows, so they are written once: where the store keeps them, and read from there.
    keys_path = work_path(spark, "key-counts") if merge else f"{store}/{folder}"
    _key_counts(rows, rules).select(
        "rule", "key", none("string").alias("file"), F.col("n").alias("num"), none("bigint").alias("den"), F.lit("key").alias("part")
    ).write.partitionBy("part").parquet(keys_path)
    key_entries = spark.read.schema(ENTRY_SCHEMA).parquet(keys_path)
    keys = key_entries.select("rule", "key", F.col("num").alias("n"))
    totals = added_counts(rows, rules, keys, known).select("rule", none("array<string>").alias("key"), none("string").alias("file"), "num", "den", F.lit("total").alias("part"))
    # A rule without any counts yet is measured all the same.
    measured_now = spark.createDataFrame([(rule_identity(r), None, None, 0, 0, "total") for r in rules], ENTRY_SCHEMA)
    entries = totals.unionByName(measured_now).unionByName(spark.createDataFrame([(None, None, f, None, None, "file") for f in fresh], ENTRY_SCHEMA))
    if merge:
        same = ["rule", "key", "file", "part"]
        entries = known.unionByName(entries).unionByName(key_entries).groupBy(*same).agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
        whole = True
    entries.write.mode("append").partitionBy("part").parquet(f"{store}/{folder}")
    number = commits[-1]["number"] + 1 if commits else 1
    spark.createDataFrame([(number, folder, whole)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return len(fresh)


def audit_increment(new_rows: DataFrame, rules: Sequence[Rule], store: str) -> DataFrame:
    """Every rule's metric over the stored table, over rows about to be appended, and over both.

    The stored table is read from its saved metrics alone (see
    ``save_metrics``).  A metric without a denominator is null and fails.
    """
    spark = new_rows.sparkSession
    known = _entries(spark, store, _commits(spark, store))
    keys = stored_once(_key_counts(new_rows, rules), "key-counts")
    added = added_counts(new_rows, rules, keys, known)
    saved = known.where("part = 'total'").groupBy("rule").agg(F.sum("num").alias("old_num"), F.sum("den").alias("old_den"))
    suite = spark.createDataFrame(
        [(rule_identity(r), r.rule_name, r.level, float(r.threshold)) for r in rules],
        "rule string, rule_name string, level string, threshold double",
    )
    ratio = lambda num, den: F.try_divide(num.cast("double"), den)
    both = suite.join(saved, "rule", "left").join(added, "rule", "left").fillna(0, ["old_num", "old_den", "alone", "num", "den"])
    return both.select(
        "rule_name",
        "level",
        ratio(F.col("old_num"), F.col("old_den")).alias("metric_before"),
        ratio(F.col("alone"), F.col("den")).alias("metric_new"),
        ratio(F.col("old_num") + F.col("num"), F.col("old_den") + F.col("den")).alias("metric_after"),
        "threshold",
    ).select(
        "rule_name", "level", "metric_before", "metric_new", "metric_after",
        F.coalesce(F.col("metric_after") >= F.col("threshold"), F.lit(False)).alias("passed"),
    )
