"""Quality metrics on the edge rows: completeness, uniqueness, type classes, rules, gate."""

from __future__ import annotations

from pyspark.sql import functions as F

from layerflow.operators import quality
from layerflow.operators.conform import conform_records
from layerflow.records import CURATED_SCHEMA
from tests.rows import text_records


def edge_curated(spark):
    return conform_records(text_records(spark))


def test_uniqueness_counts_single_keys_over_keyed_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    row = quality.uniqueness(df, ["id"]).first()
    assert (row["non_null_rows"], row["single_keys"]) == (3, 1)
    assert abs(row["metric"] - 1 / 3) < 1e-12
    assert quality.uniqueness(edge_curated(spark), ["id"]).first()["metric"] == 5 / 7


def test_completeness_counts_empty_text_as_present(spark):
    got = {r["column_name"]: r["metric"] for r in quality.completeness(edge_curated(spark)).collect()}
    assert got["id"] == 7 / 8 and got["brewery_type"] == 7 / 8 and got["postal_code"] == 7 / 8
    assert got["city"] == 1.0 and got["name"] == 1.0 and got["country"] == 1.0
    assert got["latitude"] == 5 / 8
    empty = spark.createDataFrame([], "a string")
    assert quality.completeness(empty).first()["metric"] is None


def test_type_conformance_of_edge_rows(spark):
    got = {r["column_name"]: r for r in quality.type_conformance(edge_curated(spark)).collect()}
    assert (got["city"]["string"], got["city"]["integral"], got["city"]["non_null"]) == (7, 1, 8)
    assert got["longitude"]["non_null"] == 0
    assert got["latitude"]["fractional"] == 5


def test_suite_metrics_thresholds_and_null_metrics(spark):
    rules = [
        quality.Rule("id_unique", "Error", "unique", "id"),
        quality.Rule("city_is_string", "Error", "data_type", "city", "String"),
        quality.Rule("lon_fractional", "Error", "data_type", "longitude", "Fractional"),
        quality.Rule("lat_range", "Warning", "satisfies", "latitude", "latitude BETWEEN -90 AND 90", 0.5),
        quality.Rule("name_complete", "Error", "complete", "name"),
    ]
    report = {r["constraint_name"]: r for r in quality.run_check_suite(edge_curated(spark), rules).collect()}
    assert report["id_unique"]["metric"] == 5 / 7 and not report["id_unique"]["passed"]
    assert report["city_is_string"]["metric"] == 7 / 8
    # An all-null column has no values to classify: a null metric fails.
    assert report["lon_fractional"]["metric"] is None and not report["lon_fractional"]["passed"]
    assert report["lat_range"]["metric"] == 5 / 8 and report["lat_range"]["passed"]
    assert report["name_complete"]["passed"]
    verdict = quality.quality_verdict(0, quality.run_check_suite(edge_curated(spark), rules)).first()
    assert (verdict["error_failed"], verdict["warning_failed"], verdict["passed"]) == (3, 0, False)


def test_schema_check_lists_every_mismatch(spark):
    contract = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in CURATED_SCHEMA.fields], "column_name string, data_type string"
    )
    table = spark.createDataFrame([], CURATED_SCHEMA).drop("phone").withColumn("latitude", F.col("latitude").cast("string"))
    table = table.withColumn("extra", F.lit(1))
    issues = sorted(tuple(r) for r in quality.check_schema(table, contract).collect())
    assert issues == [
        ("extra", "unexpected", None, "int"),
        ("latitude", "wrong_type", "double", "string"),
        ("phone", "missing", "string", None),
    ]
    assert quality.check_schema(spark.createDataFrame([], CURATED_SCHEMA), contract).count() == 0


def test_row_level_split(spark):
    rules = [
        quality.Rule("id_complete", "Error", "complete", "id"),
        quality.Rule("city_is_string", "Error", "data_type", "city", "String"),
        quality.Rule("lat_is_fractional", "Error", "data_type", "latitude", "Fractional"),
        quality.Rule("warn_only", "Warning", "complete", "address_1"),
    ]
    clean, bad = quality.split_row_violations(text_records(spark), rules)
    reasons = {(r["id"] or "~"): r["reasons"] for r in bad.collect()}
    assert reasons == {"a4": ["lat_is_fractional"], "a6": ["city_is_string", "lat_is_fractional"], "~": ["id_complete"]}
    assert clean.count() + bad.count() == 8


def test_malformed_keys(spark):
    ids = ["0a1b2c3d-0000-4abc-8def-0123456789ab", "0A1B2C3D-0000-4ABC-8DEF-0123456789AB", "0a1b2c3d-0000-4abc-8def-0123456789ab ", "abc", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    assert sorted(r["id"] for r in quality.malformed_keys(df).collect()) == sorted(ids[1:4])


def test_single_rule_counts_null_results_as_violations(spark):
    row = quality.check_rule(edge_curated(spark), "lat_ok", "latitude BETWEEN -90 AND 90", 0.5).first()
    assert (row["satisfied"], row["violated"], row["passed"]) == (5, 3, True)
