"""Declarative data-quality checks computed as Spark aggregates.

Metric definitions:

* completeness: non-null rows over all rows (an empty string is present);
* uniqueness: keys occurring exactly once over rows whose key is not null
  (keys a, b, b score 1/3);
* type conformance: values of the expected class over non-null values,
  text being classified by content (see ``value_class``);
* a rule (``satisfies``): rows where the SQL predicate is true over all
  rows, a null result counting as false.

A constraint passes when its metric reaches its threshold; a zero
denominator gives a null metric, which fails.  Completeness, type and rule
metrics of a whole suite come from one shared aggregate; each distinct
uniqueness key adds one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions import value_class

CHECK_NAME = "Data quality checks"
REPORT_SCHEMA = (
    "check_name string, level string, constraint_name string, column_name string, "
    "metric double, passed boolean"
)
KINDS = ("unique", "complete", "data_type", "satisfies")


@dataclass(frozen=True)
class Rule:
    """One constraint: its name, severity, kind, column, argument and threshold."""

    rule_name: str
    level: str
    constraint_kind: str
    column_name: str
    argument: str | None = None
    threshold: float = 1.0


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rules table (one row per constraint) in its stored order.

    A suite is configuration, read to the driver to build expressions.
    """
    rows = rules.collect()
    out = []
    for r in rows:
        kind = r["constraint_kind"]
        if kind not in KINDS:
            raise ValueError(f"unknown constraint kind {kind!r} in rule {r['rule_name']!r}")
        out.append(
            Rule(
                r["rule_name"],
                r["level"],
                kind,
                r["column_name"],
                r["argument"],
                1.0 if r["threshold"] is None else float(r["threshold"]),
            )
        )
    return out


def type_name(data_type: T.DataType) -> str:
    """Spark's short type name: string, double, timestamp, bigint, int, boolean…"""
    return data_type.simpleString()


def check_schema(df: DataFrame, expected: DataFrame) -> DataFrame:
    """Every missing, wrongly typed and unexpected column of ``df`` against a contract.

    ``expected`` has ``column_name`` and ``data_type``.  Names compare
    case-sensitively; order and nullability are ignored.
    """
    spark = df.sparkSession
    actual = spark.createDataFrame(
        [(f.name, type_name(f.dataType)) for f in df.schema.fields],
        "column_name string, actual_type string",
    )
    contract = expected.select("column_name", F.col("data_type").alias("expected_type"))
    both = contract.join(actual, "column_name", "full_outer")
    issue = (
        F.when(F.col("actual_type").isNull(), F.lit("missing"))
        .when(F.col("expected_type").isNull(), F.lit("unexpected"))
        .when(F.col("expected_type") != F.col("actual_type"), F.lit("wrong_type"))
    )
    return both.select(
        "column_name", issue.alias("issue"), "expected_type", "actual_type"
    ).where(F.col("issue").isNotNull())


def uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: rows with a non-null key, keys occurring once, and their ratio."""
    keyed = df.where(any_not_null(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return keyed.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("non_null_rows"),
        F.count_if(F.col("_n") == 1).cast("long").alias("single_keys"),
    ).withColumn("metric", F.try_divide(F.col("single_keys").cast("double"), F.col("non_null_rows")))


def any_not_null(columns: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNotNull()
    return out


def completeness(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Share of non-null values per column, from one aggregate."""
    columns = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null"))
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(F.inline(rows), F.col("_total").alias("total")).select(
        "column_name",
        "non_null",
        "total",
        F.try_divide(F.col("non_null").cast("double"), F.col("total")).alias("metric"),
    )


def type_conformance(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Counts of Fractional, Integral, Boolean and String values per text or number column."""
    fields = [
        f
        for f in df.schema.fields
        if (columns is None or f.name in columns)
        and isinstance(f.dataType, (T.StringType, T.NumericType, T.BooleanType))
    ]
    classes = ("Fractional", "Integral", "Boolean", "String")
    aggs = []
    for i, f in enumerate(fields):
        cls = value_class(F.col(f.name), f.dataType)
        aggs += [F.count_if(cls == c).alias(f"_{i}_{c}") for c in classes]
    agg = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                *[F.col(f"_{i}_{c}").alias(c.lower()) for c in classes],
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.inline(rows)).withColumn(
        "non_null", F.col("fractional") + F.col("integral") + F.col("boolean") + F.col("string")
    )


def rule_outcomes(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Satisfied and violated row counts of each ``satisfies`` rule, from one aggregate."""
    rules = [r for r in rules if r.constraint_kind == "satisfies"]
    spark = df.sparkSession
    if not rules:
        return spark.createDataFrame([], "rule_name string, satisfied bigint, violated bigint")
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.coalesce(F.expr(r.argument), F.lit(False))).alias(f"_s{i}") for i, r in enumerate(rules)],
    )
    rows = F.array(
        *[F.struct(F.lit(r.rule_name).alias("rule_name"), F.col(f"_s{i}").alias("satisfied")) for i, r in enumerate(rules)]
    )
    return agg.select(F.inline(rows), F.col("_total")).select(
        "rule_name", "satisfied", (F.col("_total") - F.col("satisfied")).alias("violated")
    )


def check_rule(df: DataFrame, name: str, predicate: str, threshold: float = 1.0) -> DataFrame:
    """One row: rows satisfying a SQL predicate (null counts as a violation), and the verdict."""
    rule = Rule(name, "Error", "satisfies", "", predicate, threshold)
    outcome = rule_outcomes(df, [rule])
    metric = F.try_divide(F.col("satisfied").cast("double"), F.col("satisfied") + F.col("violated"))
    return outcome.select(
        "rule_name", "satisfied", "violated", metric.alias("metric"),
        F.coalesce(metric >= F.lit(threshold), F.lit(False)).alias("passed"),
    )


def rule_terms(df: DataFrame, rule: Rule) -> tuple[Column, Column] | None:
    """Numerator and denominator aggregates of a rule that the shared scan can compute."""
    if rule.constraint_kind == "complete":
        return F.count(F.col(rule.column_name)), F.count(F.lit(1))
    if rule.constraint_kind == "data_type":
        cls = value_class(F.col(rule.column_name), df.schema[rule.column_name].dataType)
        return F.count_if(cls == F.lit(rule.argument)), F.count(F.col(rule.column_name))
    if rule.constraint_kind == "satisfies":
        return F.count_if(F.coalesce(F.expr(rule.argument), F.lit(False))), F.count(F.lit(1))
    return None


def unique_keys(rules: Sequence[Rule]) -> dict[tuple[str, ...], list[int]]:
    """The distinct keys of the uniqueness rules with the positions of their rules."""
    by_key: dict[tuple[str, ...], list[int]] = {}
    for i, r in enumerate(rules):
        if r.constraint_kind == "unique":
            by_key.setdefault(tuple(c.strip() for c in r.column_name.split(",")), []).append(i)
    return by_key


def suite_history(df: DataFrame, rules: Sequence[Rule], run_column: str = "ingestion_at") -> DataFrame:
    """Metric and verdict of every rule after each run that wrote to the table.

    Runs are the distinct values of ``run_column``; a metric covers all rows
    written up to its run.  One pass serves all runs: every row counts for the
    run that wrote it, and a key counts as unique from its first row until its
    second.  These changes, one small row per run and rule, are then summed in
    run order.  Rows without a run are left out.
    """
    spark = df.sparkSession
    run = F.col(run_column).alias("run_at")
    df = df.where(F.col(run_column).isNotNull())
    shared = [(i, t) for i, t in ((i, rule_terms(df, r)) for i, r in enumerate(rules)) if t is not None]
    terms = [a for i, (num, den) in shared for a in (num.cast("long").alias(f"_n{i}"), den.cast("long").alias(f"_d{i}"))]
    # One row per run: the rules computed in the shared pass, and zeros for the others.
    per_run = df.groupBy(run).agg(F.count(F.lit(1)).alias("_rows"), *terms)
    of_shared = {i for i, _ in shared}
    changes = per_run.select(
        "run_at",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        (F.col(f"_n{i}") if i in of_shared else F.lit(0).cast("long")).alias("num"),
                        (F.col(f"_d{i}") if i in of_shared else F.lit(0).cast("long")).alias("den"),
                    )
                    for i in range(len(rules))
                ]
            )
        ),
    )
    for key, positions in unique_keys(rules).items():
        rows = df.where(any_not_null(key)).groupBy(*key, run).agg(F.count(F.lit(1)).alias("_n"))
        earlier = Window.partitionBy(*key).orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
        seen = rows.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        single = (F.col("_before") + F.col("_n") == 1).cast("long") - (F.col("_before") == 1).cast("long")
        per_key = seen.groupBy("run_at").agg(F.sum(single).alias("num"), F.sum("_n").alias("den"))
        of_rules = F.explode(F.array(*[F.lit(p) for p in positions])).alias("pos")
        changes = changes.unionByName(per_key.select("run_at", of_rules, "num", "den"))
    meta = spark.createDataFrame(
        [(i, r.rule_name, r.level, float(r.threshold)) for i, r in enumerate(rules)],
        "pos int, rule_name string, level string, threshold double",
    )
    up_to = Window.partitionBy("pos").orderBy("run_at")
    totals = changes.groupBy("run_at", "pos").agg(F.sum("num").alias("num"), F.sum("den").alias("den")).select(
        "run_at", "pos", F.sum("num").over(up_to).alias("num"), F.sum("den").over(up_to).alias("den")
    )
    metric = F.try_divide(F.col("num").cast("double"), F.col("den"))
    return totals.join(F.broadcast(meta), "pos").select(
        "run_at", "rule_name", "level", metric.alias("metric"),
        F.coalesce(metric >= F.col("threshold"), F.lit(False)).alias("passed"),
    )


def run_check_suite(df: DataFrame, rules: Sequence[Rule], check_name: str = CHECK_NAME) -> DataFrame:
    """Metric and verdict per rule, in the suite's order.

    The result is small (one row per rule) and fully computed by Spark.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    shared = [(i, r, rule_terms(df, r)) for i, r in enumerate(rules)]
    shared = [(i, r, t) for i, r, t in shared if t is not None]
    if shared:
        aggs = []
        for i, _r, (num, den) in shared:
            aggs += [num.cast("long").alias(f"_n{i}"), den.cast("long").alias(f"_d{i}")]
        agg = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(F.lit(i).alias("pos"), F.col(f"_n{i}").alias("num"), F.col(f"_d{i}").alias("den"))
                for i, _r, _t in shared
            ]
        )
        parts.append(agg.select(F.inline(rows)))
    for key, positions in unique_keys(rules).items():
        u = uniqueness(df, key)
        parts.append(
            u.select(
                F.explode(F.array(*[F.lit(p) for p in positions])).alias("pos"),
                F.col("single_keys").alias("num"),
                F.col("non_null_rows").alias("den"),
            )
        )
    meta = spark.createDataFrame(
        [(i, check_name, r.level, r.rule_name, r.column_name, float(r.threshold)) for i, r in enumerate(rules)],
        "pos int, check_name string, level string, constraint_name string, column_name string, threshold double",
    )
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    metric = F.try_divide(F.col("num").cast("double"), F.col("den"))
    return (
        F.broadcast(meta)
        .join(values, "pos", "left")
        .select(
            "pos",
            "check_name",
            "level",
            "constraint_name",
            "column_name",
            metric.alias("metric"),
            F.coalesce(metric >= F.col("threshold"), F.lit(False)).alias("passed"),
        )
        .orderBy("pos")
        .drop("pos")
    )


def quality_verdict(schema_issues: int, report: DataFrame | None) -> DataFrame:
    """One row: schema_ok, failing Error and Warning rule counts, and the gate verdict.

    Without a report (schema mismatch) both counts are null and the gate fails.
    """
    if report is None:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame(
            [(False, None, None, False)],
            "schema_ok boolean, error_failed bigint, warning_failed bigint, passed boolean",
        )
    counts = report.agg(
        F.count_if((F.col("level") == "Error") & ~F.col("passed")).cast("long").alias("error_failed"),
        F.count_if((F.col("level") == "Warning") & ~F.col("passed")).cast("long").alias("warning_failed"),
    )
    return counts.select(
        F.lit(schema_issues == 0).alias("schema_ok"),
        "error_failed",
        "warning_failed",
        (F.lit(schema_issues == 0) & (F.col("error_failed") == 0)).alias("passed"),
    )


def row_level_violations(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Names of the row-level Error rules a row breaks, in suite order.

    Row-level rules are ``complete`` (value present) and ``data_type``
    (a present value of the expected class).
    """
    broken = []
    for r in rules:
        if r.level != "Error":
            continue
        if r.constraint_kind == "complete":
            broken.append(F.when(F.col(r.column_name).isNull(), F.lit(r.rule_name)))
        elif r.constraint_kind == "data_type":
            cls = value_class(F.col(r.column_name), df.schema[r.column_name].dataType)
            broken.append(F.when(F.col(r.column_name).isNotNull() & (cls != F.lit(r.argument)), F.lit(r.rule_name)))
    if not broken:
        return F.array().cast("array<string>")
    return F.filter(F.array(*broken), lambda x: x.isNotNull())


# Keys are UUIDs written as lower-case hexadecimal text.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def malformed_keys(df: DataFrame, key: str = "id", pattern: str = UUID_PATTERN) -> DataFrame:
    """Rows whose non-null key does not match the key format."""
    return df.where(F.col(key).isNotNull() & ~F.col(key).rlike(pattern))


def split_row_violations(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those passing every row-level Error rule and the rest with reasons."""
    tagged = df.withColumn("reasons", row_level_violations(df, rules))
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return clean, quarantined
