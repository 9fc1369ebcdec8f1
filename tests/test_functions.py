"""Column functions: numbers in text, value classes and file-name clocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions import file_name_time, iso_text, page_file_name, parse_number, utc_day, value_class


def test_parse_number_trims_and_rejects_non_numbers(spark):
    texts = [" 45.5 ", "45", "-1.5e2", ".5", "", "N/A", "abc", "1d", "NaN", "Infinity", None, "4 5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [45.5, 45.0, -150.0, 0.5, None, None, None, None, None, None, None, None]


def test_value_class_by_content(spark):
    texts = ["007", "1.5", "-2", "true", "false", "", "Bend", " 3", "1e5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(value_class(F.col("t"), T.StringType())).collect()]
    assert got == ["Integral", "Fractional", "Integral", "Boolean", "Boolean", "String", "String", "Integral", "String", None]


def test_value_class_of_doubles_is_fractional(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "d double")
    got = [r[0] for r in df.select(value_class(F.col("d"), T.DoubleType())).collect()]
    assert got == ["Fractional", None]


def test_file_clock_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024_12_22_06_00_01_400000.json",), ("junk.json",)], "f string")
        row = df.select(
            F.unix_micros(file_name_time("f")).alias("t"),
            utc_day(file_name_time("f")).alias("d"),
            page_file_name(dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), F.lit(2)).alias("n"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = dt.datetime(2024, 12, 22, 6, 0, 1, 400000, tzinfo=dt.timezone.utc)
    assert row[0]["t"] == int(expected.timestamp() * 1_000_000)
    assert row[0]["d"] == dt.date(2024, 12, 22)
    assert row[0]["n"] == "2025_01_01_00_00_00_000000.json"
    assert row[1]["t"] is None


def test_iso_text_is_utc_without_zone():
    moment = dt.datetime(2024, 12, 29, 7, 3, 17, 482915, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    assert iso_text(moment) == "2024-12-29T06:03:17.482915"
