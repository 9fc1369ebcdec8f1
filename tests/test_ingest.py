"""Checkpointed landing scenarios on a small built directory source."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerflow.operators import paging
from layerflow.plans import ingest
from layerflow.records import TEXT_RECORD_SCHEMA
from layerflow.sources import raw_json
from tests.rows import record

AT = dt.datetime(2024, 6, 1, 8, tzinfo=dt.timezone.utc)


def source(spark, n, start=0):
    rows = [record(id=f"k{i:05d}", name=f"Brewery {i}", country="US", state="OR", city="Bend") for i in range(start, start + n)]
    return spark.createDataFrame(rows, TEXT_RECORD_SCHEMA)


def visible(folder):
    return sorted(f for f in os.listdir(folder) if not f.startswith((".", "_")))


def land(spark, scratch, src, run=0):
    raw = os.path.join(scratch, "raw")
    state = os.path.join(scratch, "state")
    return ingest.ingest_directory(src, raw, state, at=AT + dt.timedelta(hours=run)), raw, state


def test_full_load_pages_and_mark(spark, scratch):
    landing, raw, state = land(spark, scratch, source(spark, 450))
    assert landing.mode == "full" and landing.landed == 450
    pages = {r["page"]: r["n"] for r in landing.records.groupBy("page").agg(F.count("*").alias("n")).collect()}
    assert pages == {1: 200, 2: 200, 3: 50}
    assert landing.records.select("file_name").distinct().count() == 3
    assert ingest.read_mark(spark, state).mark == "k00449"
    # One file per page, named by its write time; nothing else is left in the folder.
    assert visible(raw) == [f"2024_06_01_08_00_00_00000{i}.json" for i in range(3)]
    back = raw_json.page_file_records(raw_json.scan_page_files(spark, raw))
    assert back.count() == 450 and back.where("landed_at IS NULL").count() == 0
    named = {r["file_name"] for r in landing.records.where("page = 3").select("file_name").distinct().collect()}
    assert named == {"2024_06_01_08_00_00_000002.json"}
    assert sorted(map(repr, landing.records.select(*TEXT_RECORD_SCHEMA.fieldNames()).collect())) == sorted(map(repr, source(spark, 450).collect()))


def test_a_taken_page_name_fails_and_keeps_its_file(spark, scratch):
    _, raw, state = land(spark, scratch, source(spark, 10))
    name = os.path.join(raw, visible(raw)[0])
    before = open(name).read()
    with pytest.raises(FileExistsError):
        ingest.ingest_directory(source(spark, 20), raw, os.path.join(scratch, "no-state"), at=AT)
    assert open(name).read() == before and visible(raw) == [os.path.basename(name)]


def test_empty_source_saves_a_null_mark(spark, scratch):
    landing, _, state = land(spark, scratch, source(spark, 0))
    assert landing.landed == 0
    saved = ingest.read_mark(spark, state)
    assert saved.exists and saved.mark is None


def test_nothing_above_the_mark_keeps_it(spark, scratch):
    src = source(spark, 30)
    land(spark, scratch, src, 0)
    landing, _, state = land(spark, scratch, src, 1)
    assert landing.mode == "incremental" and landing.landed == 0
    assert ingest.read_mark(spark, state).mark == "k00029"


def test_incremental_runs_land_each_key_once(spark, scratch):
    land(spark, scratch, source(spark, 10), 0)
    grown = source(spark, 130)
    landed = [land(spark, scratch, grown, run)[0].landed for run in range(1, 5)]
    assert landed == [120, 0, 0, 0]
    landing, _, state = land(spark, scratch, grown, 5)
    assert ingest.read_mark(spark, state).mark == "k00129"


def test_moving_mark_replay_matches_the_original_behaviour(spark):
    runs = paging.replay_moving_mark(source(spark, 130), "id", "k00009", 50).orderBy("run").collect()
    assert [(r["run"], r["landed"]) for r in runs] == [(1, 120), (2, 100), (3, 50), (4, 0)]
    assert [r["mark_after"] for r in runs] == ["k00029", "k00079", "k00129", "k00129"]
    none = paging.replay_moving_mark(source(spark, 5), "id", "k00009", 50).collect()
    assert [(r["run"], r["landed"], r["mark_after"]) for r in none] == [(1, 0, "k00009")]


def test_an_unreadable_state_fails_the_run(spark, scratch):
    state = os.path.join(scratch, "state")
    os.makedirs(state)
    with open(os.path.join(state, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")  # made-up corrupt state file for the test
    with pytest.raises(Exception):
        ingest.ingest_directory(source(spark, 5), os.path.join(scratch, "raw"), state, at=AT)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.text(alphabet="aBc0", min_size=1, max_size=3), max_size=8),
    st.one_of(st.none(), st.text(alphabet="aBc0", min_size=1, max_size=3)),
)
def test_saved_mark_never_decreases(spark, ids, mark):
    src = spark.createDataFrame([(i,) for i in ids], "id string")
    got = ingest.next_mark(src, mark).first()["max_id"]
    above = [i for i in ids if mark is None or i > mark]
    expected = max(above + ([mark] if mark is not None else []), default=None)
    assert got == expected
    if mark is not None:
        assert got >= mark
