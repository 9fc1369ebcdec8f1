"""Small record sets built by the tests, including awkward rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from layerflow.records import CURATED_SCHEMA, RAW_SCHEMA, RECORD_FIELDS, TEXT_RECORD_SCHEMA

UTC = dt.timezone.utc


def record(**values) -> tuple:
    return tuple(values.get(f) for f in RECORD_FIELDS)


# Edge rows: a clean row, a shared group, a leading zero, an exact repeat, a null
# type with Unicode and a bad number, an empty city, a numeric-looking city, and
# a null key with a slash in the city.
EDGE = [
    record(id="a1", name="Alder", brewery_type="micro", country="US", state="OR", city="Bend", postal_code="97701", latitude="44.0"),
    record(id="a2", name="Birch", brewery_type="micro", country="US", state="OR", city="Bend", postal_code="97702", latitude="44.5"),
    record(id="a3", name="Cedar", brewery_type="brewpub", country="US", state="MA", city="Boston", postal_code="02110"),
    record(id="a3", name="Cedar", brewery_type="brewpub", country="US", state="MA", city="Boston", postal_code="02110"),
    record(id="a4", name="Dogwood", country="BR", state="SP", city="São Paulo", postal_code="01000-000", latitude="abc"),
    record(id="a5", name="Elm", brewery_type="micro", country="US", state="OR", city="", latitude="0.0005"),
    record(id="a6", name="Fir", brewery_type="planning", country="US", state="OR", city="007", postal_code="97000", latitude="45"),
    record(id=None, name="Gum", brewery_type="contract", country="US", state="OR", city="a/b", postal_code="97001", latitude="45.5"),
]


def text_records(spark: SparkSession, rows=EDGE) -> DataFrame:
    return spark.createDataFrame(rows, TEXT_RECORD_SCHEMA)


def raw_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (file_name, landed_at, record tuple, country_code)."""
    data = [(f, t, *r, cc) for f, t, r, cc in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def curated_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)
