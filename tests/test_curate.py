"""Curation runs: insert-only increments, reruns, batch splits and the summary laws."""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerflow.plans import curate, queries, summary
from layerflow.records import CURATED_SCHEMA, PARTITION_COLUMNS
from layerflow.sources import raw_json, tables
from tests.rows import at, raw_rows, record


def raw_batch(spark, ids, day):
    return raw_rows(
        spark,
        [(f"2024_03_{day:02d}_00_00_00_000000.json", at(day), record(id=i, name=f"n{i}", country="US", state="OR", city=f"c{len(i) % 3}"), None) for i in ids]
        + [(f"2024_03_{day:02d}_00_00_00_000000.json", at(day), record(id=None, name="nobody", country="US", state="OR", city="c0"), None)],
    )


def test_rerun_appends_nothing_and_null_keys_are_reported(spark, scratch):
    path = os.path.join(scratch, "curated")
    raw = raw_batch(spark, ["a", "b", "b", "c"], 1)
    first = curate.curate_into(raw, path, at(2))
    assert (first.appended, first.null_key_rows) == (3, 1)
    second = curate.curate_into(raw, path, at(3))
    assert second.appended == 0
    table = tables.scan_table(spark, path, CURATED_SCHEMA)
    assert table.count() == 3 and table.schema.fieldNames() == CURATED_SCHEMA.fieldNames()


def test_reference_mode_keeps_repeats_and_null_keys(spark):
    raw = raw_batch(spark, ["a", "b", "b"], 1)
    stored = spark.createDataFrame([], CURATED_SCHEMA)
    rows = curate.curate_increment(raw, stored, at(2), reference_mode=True)
    assert rows.count() == 4 and rows.where(F.col("id").isNull()).count() == 1


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from(["a", "b", "c", "d", "e", "f"]), min_size=1, max_size=12), st.integers(1, 3))
def test_any_split_into_batches_gives_the_same_table(spark, ids, parts):
    stored = spark.createDataFrame([], CURATED_SCHEMA)
    whole = curate.curate_increment(raw_batch(spark, ids, 1), stored, at(9))
    acc = stored
    for k in range(parts):
        chunk = ids[k::parts]
        if chunk:
            acc = acc.unionByName(curate.curate_increment(raw_batch(spark, chunk, 1), acc, at(9)))
    assert sorted(r["id"] for r in acc.collect()) == sorted(r["id"] for r in whole.collect()) == sorted(set(ids))


def test_summary_counts_add_up_and_empty_input_keeps_the_old_summary(spark, scratch):
    stored = curate.curate_increment(raw_batch(spark, ["a", "bb", "ccc", "dd"], 1), spark.createDataFrame([], CURATED_SCHEMA), at(2))
    counts = summary.brewery_summary(stored, at(3))
    assert counts.agg(F.sum("brewery_count")).first()[0] == stored.count()
    assert counts.where("brewery_count = 0").count() == 0
    path = os.path.join(scratch, "summary")
    assert summary.refresh_summary(stored, path, at(3))
    assert not summary.refresh_summary(stored.limit(0), path, at(4))
    assert tables.scan_table(spark, path).count() == counts.count()


def test_rebuild_replaces_the_table_as_one_new_version(spark, scratch):
    path = os.path.join(scratch, "curated")
    curate.curate_into(raw_batch(spark, ["a", "b"], 1), path, at(2))
    raw = raw_batch(spark, ["a", "b", "c", "c"], 3)
    assert curate.replace_curated(raw, path, at(4)).count() == 3
    table = tables.scan_table(spark, path, CURATED_SCHEMA)
    assert sorted(r["id"] for r in table.collect()) == ["a", "b", "c"]
    assert table.select("ingestion_at").distinct().count() == 1


def test_row_level_quarantine_before_curation(spark, scratch):
    from layerflow.operators.quality import Rule

    rules = [Rule("name_complete", "Error", "complete", "name"), Rule("id_complete", "Error", "complete", "id")]
    raw = raw_batch(spark, ["a", "b"], 1)
    for appended in (2, 0):
        result = curate.curate_into(
            raw, os.path.join(scratch, "curated"), at(2), rules=rules, quarantine_path=os.path.join(scratch, "quarantine")
        )
        assert result.appended == appended and result.null_key_rows == 0
        held = spark.read.parquet(os.path.join(scratch, "quarantine")).collect()
        assert [(r["id"], r["reasons"]) for r in held] == [(None, ["id_complete"])]


def test_keys_of_an_earlier_table_count_as_stored(spark, scratch):
    earlier = curate.curate_increment(raw_batch(spark, ["a"], 1), spark.createDataFrame([], CURATED_SCHEMA), at(2))
    path = os.path.join(scratch, "curated")
    result = curate.curate_into(raw_batch(spark, ["a", "b"], 3), path, at(4), earlier=earlier)
    assert [r["id"] for r in result.rows.collect()] == ["b"]
    assert [r["id"] for r in tables.scan_table(spark, path, CURATED_SCHEMA).collect()] == ["b"]


# Page files of several layouts, made up for the test; three of them are damaged.
FOLDER = {
    "2024_05_01.json": '[\n {"id": "m1", "name": "old", "city": ""},\n {"id": "m2", "name": "b"}\n]',
    "2024_05_02.json": '{"id": "m1", "name": "new", "longitude": 1.5, "country_code": "US"}\r\n\r\n{"id": "a1", "name": "stored"}',
    "2024_05_03.json": '[{"id": "m3", "name": "z"}, {"id": "m3", "name": "y", "latitude": " 2 "}, {"name": "no id"}]',
    "2024_05_04.json": '[{"id": "m1", "name": "cut',
    "2024_05_05.json": '[{"id": "m1", "name": "x"}] [{"id": "m4"}]',
    "2024_05_06.json": "\n",
    "2024_05_07.json": "[]",
}


def test_a_folder_of_mixed_layouts_is_curated(spark, scratch):
    raw = os.path.join(scratch, "uploads")
    os.makedirs(raw)
    for name, text in FOLDER.items():
        with open(os.path.join(raw, name), "w", newline="") as fh:
            fh.write(text)
    table, held = os.path.join(scratch, "curated"), os.path.join(scratch, "invalid")
    stored = curate.rebuild_from_raw(raw_rows(spark, [("f", at(1), record(id="a1", name="kept"), None)]), at(1))
    tables.append_partitioned(stored, table, PARTITION_COLUMNS)
    for appended in (3, 0):
        result = curate.curate_page_files(raw_json.scan_page_files(spark, raw), table, held, at(9))
        assert result.appended == appended
    rows = {r["id"]: (r["name"], r["longitude"], r["latitude"]) for r in tables.scan_table(spark, table, CURATED_SCHEMA).collect()}
    assert rows == {"a1": ("kept", None, None), "m1": ("new", 1.5, None), "m2": ("b", None, None), "m3": ("y", None, 2.0)}
    assert sorted(r["file_name"] for r in spark.read.parquet(held).collect()) == ["2024_05_04.json", "2024_05_05.json", "2024_05_06.json"]
    with pytest.raises(Exception, match="(?i)not.exist|not_found"):
        raw_json.scan_page_files(spark, os.path.join(scratch, "nowhere"))


def strict_records(body):
    """The records of a page body by another parser; None when it is invalid."""
    def refuse(name):
        raise ValueError(name)

    try:
        whole = json.loads(body, parse_constant=refuse)
        values = whole if isinstance(whole, list) else None
    except ValueError:
        values = None
    if values is None:
        try:
            values = [json.loads(line, parse_constant=refuse) for line in body.replace("\r\n", "\n").split("\n") if line.strip(" \t\r")]
        except ValueError:
            return None
        if not values:
            return None
    return values if all(isinstance(v, dict) for v in values) else None


def test_raw_folder_equals_another_parser(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    stored = {r["id"] for r in spark.read.parquet(f"{folder}/curated_breweries.parquet").select("id").collect()}
    newest, invalid = {}, 0
    for f in spark.read.parquet(f"{folder}/raw_uploads.parquet").orderBy("file_name").collect():
        records = strict_records(f["body"])
        invalid += records is None
        names = {}
        for r in records or []:
            if r.get("id") is not None and r["id"] not in stored:
                names.setdefault(r["id"], []).append(r.get("name"))
        newest.update(names)
    got = {r["id"]: r["name"] for r in queries.curate_raw_folder(spark, folder).collect()}
    assert invalid and set(got) == set(newest)
    assert all(got[i] == min(names, key=lambda n: (n is not None, n)) for i, names in newest.items())
