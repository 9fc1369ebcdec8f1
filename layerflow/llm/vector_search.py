"""Nearest vectors by cosine, found through a permutation index.

A few vectors serve as pivots.  Every vector is represented by the order of
its nearest pivots and posted under each of them.  Vectors that see the pivots
in a similar order are close: the footrule distance between two orders, summed
over the posting lists of the query's pivots, ranks the candidates, and the
best are compared exactly.  The index is divided into segments by a hash, each
small enough for one task, and every query visits all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.staging import staged

# Pivots are a sample of this many vectors; each vector is posted under its nearest ones.
PIVOTS, ORDER_LENGTH = 512, 64
SEGMENT_ROWS, QUERY_ROWS, RERANKED = 8_192, 16_384, 1_500


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null, without null or non-finite parts, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(m: np.ndarray) -> np.ndarray:
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """For each unit vector the numbers of its nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length]


def footrule_candidates(order: np.ndarray, asked: np.ndarray, pivots: int, best: int):
    """For each query's pivot order the ``best`` rows with the smallest footrule distance.

    A pivot missing from a row's order counts as if it came right after its end.
    """
    n, length = order.shape
    flat = order.ravel()
    by_pivot = np.argsort(flat, kind="stable")
    starts = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))
    rows, places = by_pivot // length, by_pivot % length
    for one in asked:
        gain = np.zeros(n, np.int32)
        for place, pivot in enumerate(one):
            posted = slice(starts[pivot], starts[pivot + 1])
            gain[rows[posted]] += 2 * length - place - places[posted] - np.abs(places[posted] - place)
        yield np.arange(n) if n <= best else np.argpartition(-gain, best)[:best]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    pivots: int = PIVOTS,
    order_length: int = ORDER_LENGTH,
    reranked: int = RERANKED,
) -> DataFrame:
    """The ``k`` nearest found for every query: (query_id, rank, key, score), itself excluded.

    Both tables have the key and the vector.  Score is the cosine in double
    precision; ties go to the smaller key.  Vectors without a direction take
    no part, and vectors of different length never meet.  A vector that occurs
    many times is indexed once, with its ``k + 1`` smallest keys, since no
    other copy can be among the nearest.
    """
    clean = lambda df: df.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v")
    )
    first = Window.partitionBy("v").orderBy("id")
    distinct = clean(vectors).distinct().withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") <= k + 1)
    index = staged(distinct.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    sample = [np.array(r["v"]) for r in index.orderBy(F.xxhash64("v"), "v").limit(pivots).collect()]
    segments = max(1, math.ceil(index.count() / SEGMENT_ROWS))
    asked = clean(queries).distinct()
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.select("ids", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("v"), F.lit(segments)).cast("int").alias("segment"), each(blocks).alias("block"))
    asked = asked.select("id", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), each(segments).alias("segment"))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(wanted):
            raw, q = np.stack(rows["v"]), np.stack(wanted["v"])
            norms, sizes = np.sqrt((raw * raw).sum(axis=1)), np.array([len(x) for x in rows["ids"]])
            ids = np.full((len(raw), k + 1), -1)
            for i, x in enumerate(rows["ids"]):
                ids[i, : len(x)] = x
            own = [p for p in sample if len(p) == raw.shape[1]] or [raw[0]]
            centre = _unit(np.stack(own))
            length = min(order_length, len(own))
            found = footrule_candidates(pivot_order(_unit(raw), centre, length), pivot_order(_unit(q), centre, length), len(own), reranked)
            for query, one, near in zip(wanted["id"], q, found, strict=True):
                score = (raw[near] * one).sum(axis=1) / (norms[near] * math.sqrt((one * one).sum()))
                if len(near) > k + 1:
                    # All that tie with the last place stay, so that the smaller key can win.
                    top = score >= np.partition(score, -(k + 1))[-(k + 1)]
                    near, score = near[top], score[top]
                who, score = ids[near].ravel(), np.repeat(score, k + 1)
                valid = (np.arange(k + 1) < sizes[near][:, None]).ravel() & (who != query)
                who, score = who[valid], score[valid]
                best = np.lexsort((who, -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec": who[best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec": [], "score": []})

    keys = ["size", "segment", "block"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec bigint, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", F.col("vec").alias(key), "score")
