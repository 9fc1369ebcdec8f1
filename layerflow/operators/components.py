"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.session import stored_once


def links_by_shared_value(rows: DataFrame, key: str, values: str) -> DataFrame:
    """Link every record to the smallest key among the records that share one of its values.

    ``values`` is an array column; null values are shared with nobody.  A value
    held by many records costs one link per record, not one per pair.
    """
    held = rows.select(F.col(key).alias("a"), F.explode(values).alias("value")).where("value IS NOT NULL")
    smallest = held.groupBy("value").agg(F.min("a").alias("b"))
    return held.join(smallest, "value").where("a <> b").select("a", "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest record that each linked record reaches: (node, component).

    ``links`` has the columns ``a`` and ``b``, of any type with an order.
    Every round hangs all larger neighbours of a record on the smallest one it
    sees, then all smaller ones, until each group is a star around its smallest
    record.  A chain shrinks by a constant factor per round.
    """
    stars = stored_once(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        # Larger neighbours go to the smallest record in sight, the record itself included.
        both_ways = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both_ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both_ways.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = stored_once(larger, "links")
        # The record and its other smaller neighbours go to the smallest of them.
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored_once(lowest.select("a", F.col("low").alias("b")).unionByName(smaller).distinct(), "links")
