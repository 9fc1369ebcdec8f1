"""Listings under several ids, and brewery counts month by month, on built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from layerflow.operators.components import linked_groups
from layerflow.operators.listings import repeated_listings
from layerflow.plans.summary import monthly_summary
from tests.rows import UTC, raw_rows, record, text_records

BEND = {"country": "US", "state": "OR", "city": "Bend"}


def test_chains_of_agreeing_listings_form_one_group(spark):
    rows = [
        record(id="d", name="Old Mill", phone="(541) 1", **BEND),
        record(id="c", name="OLDMILL ", address_1="1 Main St", country="us", state="O R", city="bend"),
        record(id="b", name="Mill Two", address_1="1 main st", phone="", **BEND),
        record(id="a", name="Éclair", phone="5-4-1-1", **BEND),
        record(id="e", name="Eclair", phone="n/a", **BEND),
        record(id="f", name="Old Mill", country="US", state="OR", city="Salem"),
        record(id="g", name="Old Mill", country="US", state="OR"),
        record(id="h", name="Old Mill", country="US", state="OR"),
        record(id="i", name=" ", phone="--", **BEND),
        record(id="j", name="", phone="", **BEND),
    ]
    got = {tuple(r) for r in repeated_listings(text_records(spark, rows)).collect()}
    assert got == {(x, "a", 4) for x in "abcd"}
    assert repeated_listings(text_records(spark, rows[4:])).count() == 0


def test_a_long_shuffled_chain_and_a_star_are_found_whole(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    links = [(f"c{a:03}", f"c{b:03}") for a, b in zip(order, order[1:])] + [("s000", f"s{i:03}") for i in range(1, 200)]
    groups = linked_groups(spark.createDataFrame(links, "a string, b string"))
    found = {(r["component"], r["n"]) for r in groups.groupBy("component").agg(F.count("*").alias("n")).collect()}
    assert found == {("c000", 299), ("s000", 199)}


def test_quiet_months_keep_a_row_and_empty_groups_end(spark):
    landed = lambda month, **values: (f"{month}.json", dt.datetime(2024, month, 28, 23, 59, tzinfo=UTC), record(**values), None)
    rows = [
        landed(1, id="a", brewery_type="micro", **BEND),
        landed(1, id="b", brewery_type="micro", **BEND),
        landed(3, id="a", brewery_type=None, **BEND),
        landed(4, id="a", name="new name", **BEND),
        landed(4, id="b", brewery_type="nano", **BEND),
        landed(5, id=None, brewery_type="nano", **BEND),
    ]
    got = monthly_summary(raw_rows(spark, rows)).select(F.month("month"), "brewery_type", "brewery_count", "gained", "lost")
    assert {tuple(r) for r in got.collect()} == {
        (1, "micro", 2, 2, 0), (2, "micro", 2, 0, 0), (3, "micro", 1, 0, 1), (4, "micro", 0, 0, 1),
        (3, None, 1, 1, 0), (4, None, 1, 0, 0), (5, None, 1, 0, 0),
        (4, "nano", 1, 1, 0), (5, "nano", 1, 0, 0),
    }
