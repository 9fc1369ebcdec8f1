"""Table storage: first-run creation, partitioned appends, schema evolution and replacement."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from layerflow.operators.conform import conform_records, stamp_audit_time
from layerflow.operators.layout import cluster_for_write, write_task_count
from layerflow.plans import curate
from layerflow.records import CURATED_SCHEMA, PARTITION_COLUMNS
from layerflow.sources import tables
from tests.rows import at, raw_rows, record, text_records


def edge_table(spark):
    return stamp_audit_time(conform_records(text_records(spark)), at=at(1))


def test_read_or_init_creates_only_a_missing_table(spark, scratch):
    path = os.path.join(scratch, "curated")
    df = tables.read_or_init_table(spark, path, CURATED_SCHEMA, PARTITION_COLUMNS)
    assert df.count() == 0 and df.schema.fieldNames() == CURATED_SCHEMA.fieldNames()
    again = tables.scan_table(spark, path, CURATED_SCHEMA)
    assert [f.dataType for f in again.schema.fields] == [f.dataType for f in CURATED_SCHEMA.fields]
    tables.append_partitioned(edge_table(spark), path, PARTITION_COLUMNS)
    assert tables.read_or_init_table(spark, path, CURATED_SCHEMA, PARTITION_COLUMNS).count() == 8


def test_partitioned_round_trip_keeps_partition_text(spark, scratch):
    path = os.path.join(scratch, "t")
    first, second = edge_table(spark).randomSplit([0.5, 0.5], seed=3)
    tables.append_partitioned(first, path, PARTITION_COLUMNS)
    tables.append_partitioned(second, path, PARTITION_COLUMNS)
    back = tables.scan_table(spark, path, CURATED_SCHEMA)
    cities = sorted(("~" if r["city"] is None else r["city"]) for r in back.collect())
    # 007 stays text, Unicode and the slash survive, empty text returns as null.
    assert cities == ["007", "Bend", "Bend", "Boston", "Boston", "São Paulo", "a/b", "~"]
    assert os.path.isdir(os.path.join(path, "country=US", "state=OR", "city=007"))


def test_partition_folders_have_ascii_names(spark, scratch):
    cities = ["Bend", "Länjun", "가차시", "utf8~x", "a/b", None]
    df = spark.createDataFrame(list(enumerate(cities)), "x int, city string")
    tables.append_partitioned(df, f"{scratch}/plain", ["city"])
    tables.write_snapshot(df, f"{scratch}/versions", ["city"])
    for path in (f"{scratch}/plain", f"{scratch}/versions"):
        assert all(name.isascii() for name in glob.glob(f"{path}/**", recursive=True))
        assert {r["x"]: r["city"] for r in tables.scan_table(spark, path, df.schema).collect()} == dict(enumerate(cities))
        assert tables.scan_table(spark, path).where("city = 'Länjun'").count() == 1
        assert len(tables.partition_files(spark, path, ["city"], df.schema).collect()) == len(cities)


def test_write_tasks_are_counted_where_no_shuffle_partitions_are_set(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.unset(name)
    try:
        assert write_task_count(spark) == max(int(spark.conf.get(name)), 4 * spark.sparkContext.defaultParallelism)
    finally:
        spark.conf.set(name, before)


def test_appends_never_rewrite_files(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.append_partitioned(edge_table(spark), path, PARTITION_COLUMNS)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/**/*.parquet", recursive=True)}
    tables.append_partitioned(edge_table(spark), path, PARTITION_COLUMNS)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/**/*.parquet", recursive=True)}
    assert all(after[p] == t for p, t in before.items()) and len(after) > len(before)


def test_new_columns_read_as_null_and_conflicts_fail_before_writing(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.append_partitioned(edge_table(spark), path, PARTITION_COLUMNS)
    extra = edge_table(spark).withColumn("country_code", F.lit("US"))
    schema = tables.append_with_new_columns(extra, path, CURATED_SCHEMA, PARTITION_COLUMNS)
    back = tables.scan_table(spark, path, schema)
    assert back.where(F.col("country_code").isNull()).count() == 8
    assert back.where(F.col("country_code") == "US").count() == 8
    files = len(glob.glob(f"{path}/**/*.parquet", recursive=True))
    bad = edge_table(spark).withColumn("latitude", F.col("latitude").cast("string"))
    with pytest.raises(ValueError, match="latitude"):
        tables.append_with_new_columns(bad, path, schema, PARTITION_COLUMNS)
    # The added column is remembered: its type is checked and readers see it, though nobody names it.
    number = edge_table(spark).withColumn("country_code", F.lit(1))
    with pytest.raises(ValueError, match="country_code"):
        tables.append_with_new_columns(number, path, CURATED_SCHEMA, PARTITION_COLUMNS)
    assert tables.scan_table(spark, path).columns == schema.fieldNames()
    assert len(glob.glob(f"{path}/**/*.parquet", recursive=True)) == files


def test_snapshots_replace_whole_tables_and_skip_empty_results(spark, scratch):
    path = os.path.join(scratch, "s")
    old = spark.createDataFrame([(1,), (2,)], "x int")
    tables.write_snapshot(old, path)
    committed, rows = tables.write_snapshot(spark.createDataFrame([(3,)], "x int"), path)
    assert committed and rows == 1
    assert [r.x for r in tables.scan_table(spark, path).collect()] == [3]
    committed, rows = tables.write_snapshot(spark.createDataFrame([], "x int"), path, skip_empty=True)
    assert not committed and rows == 0
    assert [r.x for r in tables.scan_table(spark, path).collect()] == [3]
    assert tables.committed_rows(spark, path) == 1


def test_upsert_replaces_changed_keys_and_leaves_earlier_files(spark, scratch):
    path = os.path.join(scratch, "curated")
    tables.append_partitioned(edge_table(spark), path, PARTITION_COLUMNS)
    untouched = glob.glob(os.path.join(path, "country=US", "state=MA", "city=Boston", "*.parquet"))
    stamp = {p: os.path.getmtime(p) for p in untouched}
    raw = raw_rows(
        spark,
        [
            ("f.json", at(3), record(id="a1", name="Alder Renamed", brewery_type="micro", country="US", state="OR", city="Bend", postal_code="97701", latitude="44.0"), None),
            ("f.json", at(3), record(id="z9", name="Zed", brewery_type="micro", country="US", state="WA", city="Yakima", postal_code="98901"), None),
        ],
    )
    changed = curate.upsert_table(raw, path, at(4))
    assert changed == 2
    back = tables.scan_table(spark, path, CURATED_SCHEMA)
    names = sorted(r["name"] for r in back.collect())
    assert names == ["Alder Renamed", "Birch", "Cedar", "Cedar", "Dogwood", "Elm", "Fir", "Gum", "Zed"]
    assert {p: os.path.getmtime(p) for p in untouched} == stamp
    assert curate.upsert_table(raw, path, at(5)) == 0


def test_cluster_for_write_gives_one_file_per_ordinary_partition(spark, scratch):
    path = os.path.join(scratch, "c")
    df = edge_table(spark)
    cluster_for_write(df, PARTITION_COLUMNS, rows_per_file=1).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    listing = {(r["city"] or "~"): (r["rows"], r["files"]) for r in tables.partition_files(spark, path, PARTITION_COLUMNS, df.schema).collect()}
    # With one row per file every partition gets as many files as rows, at most.
    assert listing["Bend"][1] <= 2 and listing["Boston"][1] <= 2
    path2 = os.path.join(scratch, "c2")
    cluster_for_write(df, PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(path2)
    files = [r["files"] for r in tables.partition_files(spark, path2, PARTITION_COLUMNS, df.schema).collect()]
    assert files and all(f == 1 for f in files)


def test_read_or_init_fails_on_an_unreadable_table(spark, scratch):
    path = os.path.join(scratch, "broken")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")  # made-up corrupt data file for the test
    with pytest.raises(Exception):
        tables.read_or_init_table(spark, path, CURATED_SCHEMA, PARTITION_COLUMNS).collect()
    assert os.listdir(path) == ["part-0.parquet"]


def test_merge_moves_keys_between_partitions_without_losing_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    place = {"country": "US", "state": "OR", "brewery_type": "micro"}
    stored = [record(id="only", name="Only", city="Bend", **place), record(id="n1", name="N1", city=None, **place), record(id="n2", name="N2", city=None, **place)]
    rows = lambda records, day: raw_rows(spark, [("f.json", at(day), r, None) for r in records])
    tables.append_partitioned(curate.rebuild_from_raw(rows(stored, 1), at(1)), path, PARTITION_COLUMNS)
    moved = rows([record(id="only", name="Only", city="Salem", **place), record(id="new", name="New", city="", **place)], 2)
    assert curate.upsert_table(moved, path, at(3)) == 2
    back = tables.scan_table(spark, path, CURATED_SCHEMA)
    assert sorted((r["id"], r["city"]) for r in back.select("id", F.coalesce("city", F.lit("-")).alias("city")).collect()) == [("n1", "-"), ("n2", "-"), ("new", "-"), ("only", "Salem")]
    assert curate.upsert_table(moved, path, at(4)) == 0


def test_added_columns_survive_merges_and_replacements(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.read_or_init_table(spark, path, CURATED_SCHEMA, PARTITION_COLUMNS)
    tables.append_partitioned(edge_table(spark).withColumn("country_code", F.lit("US")), path, PARTITION_COLUMNS)
    place = {"country": "US", "state": "OR", "city": "Bend", "brewery_type": "micro"}
    raw = raw_rows(spark, [("f.json", at(3), record(id="a1", name="Alder Renamed", **place), "CA"), ("f.json", at(3), record(id="z1", name="Zed", **place), None)])
    assert curate.upsert_table(raw, path, at(4)) == 2
    codes = lambda: {(r["id"], r["country_code"]) for r in tables.scan_table(spark, path).collect()}
    assert codes() == {("a1", "CA"), ("z1", None)} | {(i, "US") for i in ("a2", "a3", "a4", "a5", "a6", None)}
    # A merge and a replacement whose rows lack the column keep it.
    tables.replace_keys(spark, path, edge_table(spark).where("id = 'a2'"), "id", CURATED_SCHEMA, PARTITION_COLUMNS)
    assert ("a2", None) in codes() and ("a6", "US") in codes()
    tables.write_snapshot(edge_table(spark), path, PARTITION_COLUMNS)
    assert {c for _, c in codes()} == {None}
    for bad in (F.lit(1).alias("country_code"), F.lit("x").alias("Country_Code")):
        with pytest.raises(ValueError, match="(?i)country_code"):
            tables.write_snapshot(edge_table(spark).select("*", bad), path, PARTITION_COLUMNS)
    assert len(codes()) == 7


def test_partition_sizes_count_every_file_and_byte(spark, scratch):
    path = f"{scratch}/table"
    for rows in ([(1, "a"), (2, "a"), (3, "")], [(4, "a"), (5, None)]):
        tables.append_partitioned(spark.createDataFrame(rows, "n int, city string"), path, ["city"])
    got = {r["city"]: r for r in tables.partition_sizes(spark.read.parquet(path), ["city"]).collect()}
    assert {c: (r["rows"], r["files"]) for c, r in got.items()} == {"a": (3, 2), None: (2, 2)}
    on_disk = sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet"))
    assert sum(r["bytes"] for r in got.values()) == on_disk
