"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.staging import staged


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: rows (node, component).

    ``links`` has two bigint columns ``a`` and ``b`` in any order; repeats and
    links of a node with itself do no harm, links with a null are left out.
    Each round hangs neighbours on the smallest node they see, first the
    larger and then the smaller ones, until every component is a star around
    its smallest node.  Rounds grow with the logarithm of the longest chain,
    and each is written to the shared folder.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = staged(edges.distinct(), "component-links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = hung.groupBy("a").agg(F.min("b").alias("low"))
        joined = hung.join(below, "a")
        own = below.select("a", F.col("low").alias("b"))
        others = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(own.unionByName(others).distinct(), "component-links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
