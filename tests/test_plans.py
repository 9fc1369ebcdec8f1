"""Physical plans: pushdown, pruning, partial aggregation and early per-key limits."""

from __future__ import annotations

import os
import re

from layerflow.plans import curate, queries, summary
from layerflow.records import RECORD_FIELDS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_filter_reaches_the_scan(spark, data_dir):
    text = plan(queries.records_above_mark(spark, os.path.join(data_dir, "sf0.001"), mark="8"))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,8)]" in text


def test_anti_join_reads_only_the_key_of_the_target(spark, data_dir):
    text = plan(queries.new_record_keys(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<id:string>" in text
    assert "LeftAnti" in text


def test_summary_aggregates_before_the_shuffle(spark, data_dir):
    text = plan(summary.brewery_summary(queries._t(spark, os.path.join(data_dir, "sf0.001"), queries.CURATED)))
    assert text.count("HashAggregate") >= 2 or "partial_count" in text
    assert "ReadSchema: struct<brewery_type:string,city:string,country:string,state:string>" in text


def test_latest_version_is_cut_per_task_before_the_shuffle(spark, data_dir):
    df = queries.dedupe_latest_per_key(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_quality_suite_shares_one_scan_for_column_metrics(spark, data_dir):
    df = queries.quality_report(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # One aggregate for completeness, type and rule metrics plus one per uniqueness key.
    assert text.count("Aggregate [") <= 4


def test_partitioned_writes_keep_an_explicit_task_count(spark, data_dir):
    from layerflow.operators.layout import cluster_for_write, write_task_count

    curated = queries._t(spark, os.path.join(data_dir, "sf0.001"), queries.CURATED)
    text = cluster_for_write(curated, ["country", "state", "city"])._jdf.queryExecution().executedPlan().toString()
    assert f", {write_task_count(spark)}), REPARTITION_BY_NUM" in text
    assert write_task_count(spark, rows=10**12) > write_task_count(spark, rows=10**10) > write_task_count(spark)


def test_comparing_versions_moves_rows_by_id_only(spark, data_dir):
    from layerflow.operators.keys import rows_without_equal

    folder = os.path.join(data_dir, "sf0.001")
    latest = curate.latest_conformed(queries._t(spark, folder, queries.RAW))
    df = rows_without_equal(latest, queries._t(spark, folder, queries.CURATED), "id", RECORD_FIELDS)
    join = next(line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line)
    assert re.search(r"Join \[id#\d+\], \[_known_id#\d+\], LeftAnti", join), join


def test_profile_counts_each_column_without_expanding_rows(spark, data_dir):
    df = queries.profile_columns(spark, os.path.join(data_dir, "sf0.001"))
    assert "Expand" not in df._jdf.queryExecution().optimizedPlan().toString()
