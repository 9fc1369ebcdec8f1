"""Repairing the curated table from a directory scan, on built rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from layerflow.operators import quality
from layerflow.operators.conform import conform_records, stamp_audit_time
from layerflow.plans import repair
from layerflow.records import CURATED_SCHEMA, PARTITION_COLUMNS
from layerflow.sources import tables
from tests.rows import at, record, text_records

PLACE = {"country": "US", "state": "OR", "city": "Bend"}


def stored(spark, day, *records):
    return stamp_audit_time(conform_records(text_records(spark, list(records))), at=at(day))


def test_repair_equals_the_directory_and_archives_the_rest(spark, scratch):
    table, archive = os.path.join(scratch, "curated"), os.path.join(scratch, "archive")
    same, old, gone, nobody = (record(id=i, name=n, **PLACE) for i, n in (("a", "A"), ("b", "old"), ("c", "gone"), (None, "no id")))
    tables.read_or_init_table(spark, table, CURATED_SCHEMA, PARTITION_COLUMNS)
    coded = stored(spark, 2, same, same, old, gone, nobody).withColumn("country_code", F.lit("US"))
    tables.append_partitioned(coded, table, PARTITION_COLUMNS)
    tables.append_partitioned(stored(spark, 3, same, nobody), table, PARTITION_COLUMNS)
    before = tables.scan_table(spark, table).count()

    now = text_records(spark, [same, record(id="b", name="new", **PLACE), record(id="d", name="D", country="US", state="", city=None, latitude=" 1e1 ")])
    assert repair.repair_from_directory(now, table, archive, at(5)) == repair.Repair(archived=6, added=2)
    rows = {r["id"]: (r["name"], r["latitude"], r["ingestion_at"].day, r["country_code"]) for r in tables.scan_table(spark, table).collect()}
    assert rows == {"a": ("A", None, 2, "US"), "b": ("new", None, 5, None), "d": ("D", 10.0, 5, None)}
    held = [(r["id"], r["reason"]) for r in repair.archived_rows(spark, table, archive).collect()]
    assert sorted(held, key=repr) == sorted(
        [("a", repair.REPEATED)] * 2 + [("b", repair.OUTDATED), ("c", repair.DELISTED)] + [(None, repair.NO_KEY)] * 2, key=repr
    )
    assert before == len(held) + 1  # only one stored row stayed

    # The same directory again changes and archives nothing.
    version = tables.current_version(spark, table)
    assert repair.repair_from_directory(now, table, archive, at(6)) == repair.Repair(0, 0)
    assert tables.current_version(spark, table) == version
    # Rows archived by a repair that never committed are not in the archive.
    spark.read.parquet(archive).withColumn("repair", F.lit(1).cast("long")).write.mode("append").parquet(archive)
    assert repair.archived_rows(spark, table, archive).count() == len(held)


RULES = [
    quality.Rule("unique_id", "Error", "unique", "id"),
    quality.Rule("has_name", "Error", "complete", "name", threshold=0.6),
    quality.Rule("north", "Warning", "satisfies", "latitude", "latitude > 0"),
]


def test_history_follows_each_rule_over_the_runs(spark):
    runs = [
        stored(spark, 1, record(id=None), record(id=None)),
        stored(spark, 2, record(id="a", name="A", latitude="1"), record(id="b", name="B", latitude="-1")),
        stored(spark, 3, record(id="a", name="A"), record(id="c", name="C"), record(id="c", name="C")),
        stored(spark, 4, record(id="a", name="A")),
    ]
    table = runs[0].unionByName(runs[1]).unionByName(runs[2]).unionByName(runs[3])
    got = {(r["run_at"].day, r["rule_name"]): (r["metric"], r["passed"]) for r in quality.suite_history(table, RULES).collect()}
    assert len(got) == 12
    for day in (1, 2, 3, 4):
        so_far = quality.run_check_suite(table.where(F.col("ingestion_at") <= F.lit(at(day))), RULES)
        for r in so_far.collect():
            assert got[(day, r["constraint_name"])] == (r["metric"], r["passed"]), (day, r)
    assert got[(1, "unique_id")] == (None, False) and got[(2, "unique_id")] == (1.0, True) and got[(3, "unique_id")] == (0.2, False)
