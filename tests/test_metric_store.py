"""Saved quality metrics: a grown table is read from its new files on, with the results of a full check."""

from __future__ import annotations

import pytest

from layerflow.operators import metric_store, quality
from layerflow.sources import tables

RULES = [
    quality.Rule("id_unique", "Error", "unique", "id"),
    quality.Rule("place_unique", "Warning", "unique", "city, name", threshold=0.2),
    quality.Rule("name_complete", "Error", "complete", "name"),
    quality.Rule("city_is_text", "Error", "data_type", "city", "String", 0.5),
    quality.Rule("short_name", "Warning", "satisfies", "name", "length(name) < 3"),
]
SCHEMA = "id string, name string, city string"
FIRST = [("a", "x", "São Paulo"), ("b", "y", "a/b"), ("b", None, "a/b"), (None, "x", "50% [off]")]
SECOND = [("a", "x", "São Paulo"), ("c", "long", None), ("d", "z", "12")]
THIRD = [("a", None, None), ("e", "long", "12"), ("e", "", None)]


def full_check(df) -> dict:
    return {r["constraint_name"]: r["metric"] for r in quality.run_check_suite(df, RULES).collect()}


def audited(new, store) -> dict:
    return {r["rule_name"]: r for r in metric_store.audit_increment(new, RULES, store).collect()}


@pytest.mark.parametrize("merge_after", [1, 20])
def test_audits_of_a_growing_table_equal_full_checks(spark, scratch, monkeypatch, merge_after):
    monkeypatch.setattr(metric_store, "MERGE_AFTER", merge_after)
    table, store = f"{scratch}/table", f"{scratch}/store"
    stored = spark.createDataFrame([], SCHEMA)
    tables.read_or_init_table(spark, table, stored.schema, ["city"])
    for rows in (FIRST, SECOND, THIRD):
        new = spark.createDataFrame(rows, SCHEMA)
        scan = tables.scan_table(spark, table)
        files = set(scan.inputFiles())
        metric_store.save_metrics(scan, table, RULES, store)
        got = audited(new, store)
        before, alone, after = full_check(scan), full_check(new), full_check(scan.unionByName(new))
        for name, row in got.items():
            assert (row["metric_before"], row["metric_new"], row["metric_after"]) == (before[name], alone[name], after[name]), name
        tables.append_partitioned(new, table, ["city"])
        added = set(tables.scan_table(spark, table).inputFiles()) - files
        assert metric_store.save_metrics(tables.scan_table(spark, table), table, RULES, store) == len(added)
        assert metric_store.save_metrics(tables.scan_table(spark, table), table, RULES, store) == 0


def test_without_new_rows_nothing_changes(spark, scratch):
    spark.createDataFrame(FIRST, SCHEMA).write.parquet(f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table")
    metric_store.save_metrics(table, f"{scratch}/table", RULES, f"{scratch}/store")
    for row in audited(spark.createDataFrame([], SCHEMA), f"{scratch}/store").values():
        assert row["metric_new"] is None and row["metric_after"] == row["metric_before"]


def test_replaced_files_and_new_rules_are_counted_afresh(spark, scratch):
    path, store = f"{scratch}/table", f"{scratch}/store"
    spark.createDataFrame(FIRST, SCHEMA).write.parquet(path)
    metric_store.save_metrics(spark.read.parquet(path), path, RULES[:2], store)
    metric_store.save_metrics(spark.read.parquet(path), path, RULES, store)
    spark.createDataFrame(SECOND, SCHEMA).write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    assert metric_store.save_metrics(table, path, RULES, store) == len(table.inputFiles())
    got = audited(spark.createDataFrame([], SCHEMA), store)
    assert {n: r["metric_before"] for n, r in got.items()} == full_check(table)


def test_a_first_audit_does_not_join_its_keys(spark):
    rows = spark.createDataFrame(FIRST, SCHEMA)
    keys = metric_store._key_counts(rows, RULES)
    added = metric_store.added_counts(rows, RULES, keys, metric_store._no_entries(spark))
    assert "Join" not in added._jdf.queryExecution().optimizedPlan().toString()
    assert {r["alone"] - r["num"] for r in added.collect()} == {0}
