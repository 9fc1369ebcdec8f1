"""The paged directory data source, reading page files through file:// URLs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from layerflow.operators import paging
from layerflow.plans import curate
from layerflow.records import CURATED_SCHEMA, PARTITION_COLUMNS, RECORD_FIELDS, TEXT_RECORD_SCHEMA
from layerflow.sources import raw_json, tables
from layerflow.sources.paged import DirectoryApiSource, DirectoryStreamReader
from layerflow.streaming import follow_directory
from tests.rows import at, raw_rows, record


def write_pages(folder, rows, per_page, descending, spare):
    ordered = sorted(rows, key=lambda r: r[0], reverse=descending)
    pages = [ordered[i : i + per_page] for i in range(0, len(ordered), per_page)]
    for n, page in enumerate(pages + [[]] * spare, start=1):
        with open(os.path.join(folder, f"page-{n}.json"), "w") as fh:
            json.dump([{f: v for f, v in zip(RECORD_FIELDS, r)} for r in page], fh)


def rows(n):
    return [record(id=f"k{i:04d}", name=f"Brewery {i}", latitude=None if i % 3 else "45.5", city="Bend") for i in range(n)]


def test_parallel_full_scan_matches_table_paging(spark, scratch):
    spark.dataSource.register(DirectoryApiSource)
    data = rows(450)
    write_pages(scratch, data, 200, False, spare=4)
    url = "file://" + scratch + "/page-{page}.json"
    df = spark.read.format("directory_api").option("url", url).option("per_page", 200).option("partitions", 4).load()
    expected = paging.paged_full_scan(spark.createDataFrame(data, TEXT_RECORD_SCHEMA), "id", 200)
    assert sorted(map(repr, df.collect())) == sorted(map(repr, expected.collect()))


def test_incremental_scan_stops_below_the_mark(spark, scratch):
    spark.dataSource.register(DirectoryApiSource)
    data = rows(300)
    write_pages(scratch, data, 50, True, spare=0)
    url = "file://" + scratch + "/page-{page}.json"
    df = (
        spark.read.format("directory_api")
        .option("url", url)
        .option("per_page", 50)
        .option("partitions", 3)
        .option("mark", "k0179")
        .load()
    )
    got = df.collect()
    assert sorted(r["id"] for r in got) == [f"k{i:04d}" for i in range(180, 300)]
    expected = paging.paged_incremental_scan(spark.createDataFrame(data, TEXT_RECORD_SCHEMA), "id", "k0179", 50)
    assert sorted(map(repr, got)) == sorted(map(repr, expected.collect()))
    assert df.agg(F.max("page")).first()[0] == 3


def test_api_landing_full_then_incremental(spark, scratch):
    import datetime as dt

    from layerflow.plans import ingest

    asc, desc = os.path.join(scratch, "asc"), os.path.join(scratch, "desc")
    os.makedirs(asc)
    os.makedirs(desc)
    write_pages(asc, rows(250), 200, False, spare=8)
    raw, state = os.path.join(scratch, "raw"), os.path.join(scratch, "state")
    at = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    first = ingest.ingest_from_api(
        spark, "file://" + asc + "/page-{page}.json", "file://" + desc + "/page-{page}.json", raw, state, at
    )
    assert (first.mode, first.landed, first.new_mark) == ("full", 250, "k0249")
    # The directory grows by 60 records; incremental pages run in descending order.
    write_pages(desc, rows(310), 50, True, spare=8)
    second = ingest.ingest_from_api(
        spark, "file://" + asc + "/page-{page}.json", "file://" + desc + "/page-{page}.json", raw, state,
        at + dt.timedelta(days=7),
    )
    assert (second.mode, second.landed, second.new_mark) == ("incremental", 60, "k0309")
    assert sorted(r["page"] for r in second.records.select("page").distinct().collect()) == [1, 2]


def test_the_directory_is_followed_across_failures_and_restarts(spark, scratch, monkeypatch):
    targets = follow_directory.FollowTargets(*(os.path.join(scratch, n) for n in ("raw", "curated", "log")))
    stored = curate.rebuild_from_raw(raw_rows(spark, [("f", at(1), record(id="k0007", name="kept"), None)]), at(1))
    tables.append_partitioned(stored, targets.curated, PARTITION_COLUMNS)
    url, progress = "file://" + scratch + "/page-{page}.json", os.path.join(scratch, "progress")
    follow = lambda: follow_directory.follow_directory(spark, url, targets, progress).awaitTermination()

    write_pages(scratch, rows(450), 200, False, spare=12)
    curated = follow_directory.curate_into
    monkeypatch.setattr(follow_directory, "curate_into", lambda *a: curated(*a) and 1 / 0)
    with pytest.raises(Exception, match="ZeroDivision|division"):
        follow()  # the first batch stops after everything but its last step
    monkeypatch.setattr(follow_directory, "curate_into", curated)
    follow()
    write_pages(scratch, rows(700), 200, False, spare=12)
    for _ in range(2):
        follow()
    landed = {r["id"]: (r["appended"], r["batch_id"]) for r in follow_directory.followed_records(spark, targets.log).collect()}
    assert len(landed) == 700 == follow_directory.followed_records(spark, targets.log).count()
    assert all(v == (i != "k0007", int(i >= "k0450")) for i, v in landed.items())
    raw = raw_json.page_file_records(raw_json.scan_page_files(spark, targets.raw))
    assert raw.count() == 700 == raw.select("id").distinct().count()
    table = tables.scan_table(spark, targets.curated, CURATED_SCHEMA)
    assert table.count() == 700 and table.where("name = 'kept'").count() == 1


def test_ranges_of_keys_survive_moved_pages(scratch):
    write_pages(scratch, rows(1000), 100, False, spare=20)
    reader = DirectoryStreamReader({"url": "file://" + scratch + "/page-{page}.json", "per_page": "100", "partitions": "3"})
    ranges = reader.partitions({"key": "k0249"}, {"key": "k0899"})
    write_pages(scratch, [record(id=f"a{i}") for i in range(150)] + rows(1000), 100, False, spare=20)
    assert [r[1] for part in ranges for r in reader.read(part)] == [f"k{i:04d}" for i in range(250, 900)]
    assert reader.partitions({"key": "k0899"}, {"key": "k0899"}) == [] and reader.latestOffset() == {"key": "k0999"}
