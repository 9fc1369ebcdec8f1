"""Keyed operators on hand-built rows: anti joins, marks, latest versions and changes."""

from __future__ import annotations

from pyspark.sql import functions as F

from layerflow.operators import keys
from layerflow.operators.conform import conform_records
from layerflow.plans import curate
from layerflow.records import VALUE_FIELDS
from tests.rows import EDGE, at, curated_rows, raw_rows, record, text_records


def test_new_records_keeps_repeats_and_null_keys(spark):
    incoming = text_records(spark)
    existing = text_records(spark, [EDGE[0]])
    out = keys.new_records(incoming, existing, ["id"])
    ids = sorted((r["id"] or "~") for r in out.collect())
    assert ids == ["a2", "a3", "a3", "a4", "a5", "a6", "~"]
    assert out.columns == incoming.columns
    # The null-key row comes back on every run.
    assert keys.new_records(out, out, ["id"]).where(F.col("id").isNull()).count() == 1


def test_filter_above_mark_is_strict_and_case_sensitive(spark):
    df = spark.createDataFrame([("a",), ("b",), ("B",), (None,), ("b ",)], "id string")
    assert sorted(r[0] for r in keys.filter_above_mark(df, "id", "b").collect()) == ["b "]
    assert keys.filter_above_mark(df, "id", None).count() == 5


def test_high_water_mark_of_empty_input_is_null(spark):
    empty = spark.createDataFrame([], "id string")
    row = keys.high_water_mark(empty).first()
    assert row["max_id"] is None and row["landed_rows"] == 0


def test_latest_per_key_order_and_ties(spark):
    raw = raw_rows(
        spark,
        [
            ("f1.json", at(1), record(id="k", name="old"), None),
            ("f2.json", at(2), record(id="k", name="zed"), None),
            ("f2.json", at(2), record(id="k", name="amy"), None),
            ("f3.json", at(2), record(id="k", name="mid"), None),
            ("f9.json", at(9), record(id=None, name="gone"), None),
            ("f1.json", at(1), record(id="j", name=None), None),
            ("f1.json", at(1), record(id="j", name="x"), None),
        ],
    )
    got = {r["id"]: r["name"] for r in keys.latest_per_key(raw).collect()}
    # Same landed_at: the greater file name wins; within a file the smaller fields, nulls first.
    assert got == {"k": "mid", "j": None}


def test_changed_records_names_fields(spark):
    raw = raw_rows(
        spark,
        [
            ("f1.json", at(1), record(id="n1", name="New"), None),
            ("f1.json", at(1), record(id="u1", name="Now", latitude=" 4.50 "), None),
            ("f1.json", at(1), record(id="s1", name="Same", latitude="1"), None),
        ],
    )
    stored = conform_records(
        raw_rows(
            spark,
            [
                ("f0.json", at(1), record(id="u1", name="Was", latitude="4.5", city=None), None),
                ("f0.json", at(1), record(id="s1", name="Same", latitude="1.0"), None),
            ],
        )
    ).withColumn("ingestion_at", F.lit(at(1)))
    latest = curate.latest_conformed(raw)
    out = {r["id"]: (r["change"], r["changed_fields"]) for r in keys.changed_records(latest, stored, "id", VALUE_FIELDS).collect()}
    assert out == {"n1": ("new", []), "u1": ("updated", ["name"])}


def test_merge_replaces_changed_ids_and_keeps_the_rest(spark):
    stored = curated_rows(
        spark,
        [
            ("k1", "A", *[None] * 14, at(1)),
            ("k1", "A", *[None] * 14, at(1)),
            ("k2", "B", *[None] * 14, at(1)),
            (None, "N", *[None] * 14, at(1)),
        ],
    )
    raw = raw_rows(
        spark,
        [
            ("f.json", at(3), record(id="k1", name="A"), None),
            ("f.json", at(3), record(id="k2", name="B2"), None),
            ("f.json", at(3), record(id="k3", name="C"), None),
        ],
    )
    merged = curate.merge_latest_versions(stored, raw, at(5))
    rows = sorted(((r["id"] or "~"), r["name"]) for r in merged.collect())
    assert rows == [("k1", "A"), ("k1", "A"), ("k2", "B2"), ("k3", "C"), ("~", "N")]
    again = curate.merge_latest_versions(merged, raw, at(6))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))


def test_most_known_keys_leave_before_the_join(spark):
    incoming = spark.createDataFrame([(None if i % 50 == 0 else f"k{i % 900}", i) for i in range(3000)], "id string, x int")
    stored = spark.createDataFrame([(f"k{i}",) for i in range(0, 880)] + [(None,)], "id string")
    new = sorted(r["x"] for r in keys.new_records(incoming, stored, ["id"]).collect())
    for slots in (1, 1 << 16, keys.KEY_SLOTS):
        rest = keys.without_most_known(incoming, stored, "id", slots)
        assert rest.columns == incoming.columns
        assert sorted(r["x"] for r in keys.new_records(rest, stored, ["id"]).collect()) == new
    assert rest.count() < len(new) + 30
