"""Hard negatives for contrastive training, chosen relative to each anchor's positives.

An anchor is compared with every vector.  Its nearest rows of the same label are
its positives; a hard negative of a positive is a row of another label whose
score lies in a window below the positive's score.  The windows of one anchor
overlap, so their negatives are not searched one window at a time: the upper
ends of the windows divide the scores into slots, every task keeps the best few
rows of each slot, and reading the slots from the top down gives the best rows
below each upper end at once.

Anchors and vectors meet in blocks of bounded size, every block pair in a task
of its own, so a label that most rows share makes no task larger.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.staging import staged

# Rows and anchors of one task, and the scores it holds at a time.
BLOCK_ROWS, SCORES_AT_ONCE = 65_536, 4_000_000
# Components are stored as whole parts of 1/256.
SCALE = 256
LIMIT = 2**63 - 1


def complete(vector: Column) -> Column:
    """Vectors that are present, without null or non-finite components."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(known, F.lit(False))


def _matrix(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = vectors.combine_chunks()
    parts = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(parts * scale).reshape(len(flat), -1)


def whole_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; products beyond 64 bits are held at their limits."""
    if not anchors.shape[1]:
        return np.zeros((len(anchors), len(rows)), np.int64)
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if largest < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    exact = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object)
    return np.clip(exact(anchors) @ exact(rows).T, -LIMIT, LIMIT).astype(np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _compare(rows: DataFrame, anchors: DataFrame, choose: Callable, returns: str) -> DataFrame:
    """Run ``choose`` for every anchor over the scores of every row, block by block.

    ``rows`` is a stored table, so that the numbers that deal its rows to the
    blocks are the same whenever a task runs again.
    """
    spark = rows.sparkSession
    n_rows, n_anchors = rows.count(), anchors.count()
    segments = max(math.ceil(n_rows / BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    blocks = max(1, math.ceil(n_anchors / BLOCK_ROWS))
    dealt = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", F.size("v").alias("size"), dealt(segments).alias("segment")).withColumn("block", each(blocks))
    anchors = anchors.select("*", F.size("v").alias("size"), dealt(blocks).alias("block")).withColumn("segment", each(segments))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [f.split()[0] for f in returns.split(", ")]
        found: list[tuple] = []
        if len(left) and len(right):
            ids, labels = left["id"].to_numpy(), left["label"].to_numpy()
            values, asked = _matrix(left["v"], SCALE), _matrix(right["v"], SCALE)
            about = right.drop_columns(["v"]).to_pylist()
            step = max(1, SCORES_AT_ONCE // len(values))
            for at in range(0, len(asked), step):
                scores = whole_scores(asked[at : at + step], values)
                for anchor, one in zip(about[at : at + step], scores):
                    found += choose(anchor, ids, labels, one)
        columns = list(zip(*found)) or [[] for _ in names]
        types = {"bigint": pa.int64(), "int": pa.int32()}
        return pa.table({n: pa.array(c, types[f.split()[1]]) for n, f, c in zip(names, returns.split(", "), columns)})

    keys = ["size", "segment", "block"]
    return rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(search, returns)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    k: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """The ``k`` best hard negatives of every anchor and positive.

    Both tables have key, label and vector.  A score is the inner product of
    two vectors in whole parts of 1/256 per component; higher scores come
    first, ties by smaller key.  A negative's score lies between the two
    percentages in ``window`` of its positive's score, both included.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without key or label, and vectors that are null or hold a null or
    non-finite component, take no part.  Vectors of different length never
    meet.  Rows that repeat a key are candidates each; of anchors that repeat a
    key the smallest by label and vector is taken.  Other columns are ignored.
    """
    low, high = window
    clean = lambda df: df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & complete(F.col(vector))).select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("v")
    )
    rows = staged(clean(vectors), "labelled-vectors")
    one = clean(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("a"))
    asked = staged(one.select("id", "a.label", "a.v"), "anchors")

    def same_label(anchor, ids, labels, scores):
        own = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        return [(anchor["id"], int(ids[i]), int(scores[i])) for i in own[best_of(scores[own], ids[own], positives)]]

    by_score = lambda *group: Window.partitionBy(*group).orderBy(F.col("score").desc(), "other")
    near = _compare(rows, asked, same_label, "anchor bigint, other bigint, score bigint")
    near = near.withColumn("n", F.row_number().over(by_score("anchor"))).where(F.col("n") <= positives)
    # At most ``positives`` entries per anchor, greatest score first.
    chosen = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("n", "other", "score"))).alias("near"))
    chosen = staged(chosen, "positives")

    def per_slot(anchor, ids, labels, scores):
        ends = [high * p["score"] // 100 for p in anchor["near"]]
        floor = min(-(-low * p["score"] // 100) for p in anchor["near"])
        other = np.flatnonzero((labels != anchor["label"]) & (scores <= ends[0]) & (scores >= floor))
        # Slot s holds the scores that s of the windows' upper ends reach.
        slot = (scores[other][:, None] <= np.array(ends)).sum(axis=1)
        out = []
        for s in np.unique(slot):
            inside = other[slot == s]
            out += [(anchor["id"], int(s), int(ids[i]), int(scores[i])) for i in inside[best_of(scores[inside], ids[inside], k)]]
        return out

    limits = asked.join(chosen, F.col("id") == F.col("anchor")).select("id", "label", "v", "near")
    slots = _compare(rows, staged(limits, "anchor-limits"), per_slot, "anchor bigint, slot int, other bigint, score bigint")
    slots = slots.withColumn("n", F.row_number().over(by_score("anchor", "slot"))).where(F.col("n") <= k)
    # At most ``positives * k`` entries per anchor.  Slots follow each other downwards, so this is also their order by score.
    order = F.struct((-F.col("score")).alias("down"), F.col("other"), "slot", "score")
    merged = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(order)).alias("below"))
    pairs = merged.join(chosen, "anchor").select("anchor", "below", F.explode("near").alias("p"))
    best = F.slice(F.filter("below", lambda x: x["slot"] >= F.col("p.n")), 1, k)
    whole = lambda c, factor: c.cast("decimal(20,0)") * F.lit(factor)
    inside = F.filter(best, lambda x: whole(x["score"], 100) >= whole(F.col("p.score"), low))
    return pairs.select("anchor", "p", F.posexplode(inside).alias("at", "x")).select(
        F.col("anchor").alias("anchor_id"), F.col("p.other").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("x.other").alias("negative_id"), F.col("p.score").alias("positive_score"), F.col("x.score").alias("negative_score"),
    )
