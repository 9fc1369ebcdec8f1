"""The raw JSON layer: landing round trips and parsing of landed page bodies."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from layerflow.operators import audit
from layerflow.records import TEXT_RECORD_SCHEMA
from layerflow.sources import raw_json
from tests.rows import text_records

T0 = dt.datetime(2024, 5, 1, 6, tzinfo=dt.timezone.utc)


def files(spark, bodies):
    rows = [(f"2024_05_01_06_00_{i:02d}_000000.json", T0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")


def test_landing_round_trip_keeps_text_and_all_null_columns(spark, scratch):
    path = os.path.join(scratch, "raw")
    df = text_records(spark)
    raw_json.land_raw_json(df, path)
    back = raw_json.scan_raw_json(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    with open(next(p for p in (os.path.join(path, f) for f in os.listdir(path)) if p.endswith(".json"))) as fh:
        assert '"address_3":null' in fh.readline()


def test_page_files_are_one_file_per_page(spark, scratch):
    path = os.path.join(scratch, "raw")
    df = text_records(spark).withColumn("file_name", F.when(F.col("city") == "Bend", "p1.json").otherwise("p 2.json"))
    files = raw_json.land_page_files(df, path)
    assert sorted(os.path.basename(f) for f in files) == ["p 2.json", "p1.json"]
    assert sorted(f for f in os.listdir(path) if not f.startswith(".")) == ["p 2.json", "p1.json"]
    assert len(open(os.path.join(path, "p1.json")).read().splitlines()) == 2
    back = raw_json.page_file_records(raw_json.scan_page_files(spark, path))
    assert back.count() == df.count() and back.where("landed_at IS NULL").count() == 0


def test_truncated_json_lines_fail_the_read(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "x.json"), "w") as fh:
        fh.write('{"id": "a1", "name": "ok"}\n{"id": "a2", "na')
    with pytest.raises(Exception):
        raw_json.scan_raw_json(spark, path).collect()


# Page bodies below are made up for the test, including deliberately broken ones.
BODIES = [
    '[\n  {"id": "a1", "longitude": "-1.5", "latitude": 45}\n]',
    '[{"id": "a2", "longitude": " 2.25 ", "extra": [1]}, {"id": "a3", "latitude": "N/A"}]',
    '{"id": "a4", "country_code": "US"}\n\n{"id": "a5", "latitude": 1.5e1}\n',
    '[{"id": "a6"}, {"id": "a7", "na',
    "[]",
    "[1, 2]",
    '{"id": "a8"}\nnot json\n',
    '{\n  "id": "a9"\n}',
    '[{"id": "b1"}] and more',
    '{"id": "b2"} {"id": "b3"}',
    '[{"id": "b4"}]\n[{"id": "b5"}]',
    '{"id": "b6"}, {"id": "b7"}',
    '[{"id": "b8"},]',
    '[{"id": "b9"}]]',
    "",
    " \n\t\r\n",
    None,
    "<html>busy</html>",
    '[{"id": 01}]',
    '{"id": "a6"}\r\n \t\r\n{"id": "a7"}\r\n',
]


def test_parse_accepts_arrays_and_lines_and_quarantines_the_rest(spark):
    records, quarantine = raw_json.parse_landed_files(files(spark, BODIES))
    got = {r["id"]: (r["longitude"], r["latitude"], r["country_code"]) for r in records.collect()}
    assert got == {
        "a1": (-1.5, 45.0, None),
        "a2": (2.25, None, None),
        "a3": (None, None, None),
        "a4": (None, None, "US"),
        "a5": (None, 15.0, None),
        "a6": (None, None, None),
        "a7": (None, None, None),
    }
    bad = {r["file_name"][17:19]: r["reason"] for r in quarantine.collect()}
    assert set(bad) == {"03", "05", "06", "07", *[f"{i:02d}" for i in range(8, 19)]} and None not in bad.values()
    assert bad["03"] == raw_json.REASON_MALFORMED and bad["05"] == raw_json.REASON_NOT_OBJECTS


def test_schema_inference_and_drift(spark):
    landed = files(spark, BODIES)
    kinds = {r["field_name"]: (r["kinds"], r["non_null"], r["files"]) for r in audit.infer_raw_schema(landed).collect()}
    assert kinds["latitude"] == (["number", "string"], 3, 3)
    assert kinds["extra"] == (["array"], 1, 1)
    drift = {r["file_name"][17:19]: r for r in audit.raw_schema_drift(landed).collect()}
    assert drift["01"]["extra_fields"] == ["extra"]
    assert drift["00"]["numeric_coordinates"] and "name" in drift["00"]["missing_fields"]
    assert len(drift["04"]["missing_fields"]) == 16
