"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A fingerprint is 64 bits of majority votes over the hashes of a text's word
shingles.  To find all fingerprints within a few bits of each other, the trie
over their bits is joined with itself: pairs of nodes are traversed together,
differing bits add up on the way down, and a pair is dropped as soon as it
exceeds its error budget.

Two fingerprints with at most ``d`` differing bits have at most ``d // 2`` of
them in the first half or fewer than ``d - d // 2`` in the second.  So the
trie is walked twice, once from either half, with that smaller budget for the
first 32 levels; this prunes most pairs near the root.  The top levels of the
trie divide the work among tasks.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.components import components
from layerflow.llm.staging import staged, text_column

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
# Fingerprints that one task takes from its own part of the trie, about.
PER_BLOCK = 32_768
SHINGLES_AT_ONCE, NODE_PAIRS_AT_ONCE, LEAF_PAIRS = 1 << 16, 1 << 16, 32
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; zero without words.

    A-Z count as a-z and words are divided by blanks.  A text shorter than a
    shingle is one shingle.  A bit is set if it is in over half of the hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1 :].tolist()
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    votes, total = np.zeros(64, np.int64), len(stops)
    digest, offsets = xxhash.xxh64_intdigest, np.arange(0, 2048, 256)
    for i in range(0, total, SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], stops[part], strict=True)], "<u8")
        by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + offsets).ravel(), minlength=2048)
        votes += np.einsum("kv,vb->kb", by_byte.reshape(8, 256), _BITS).ravel()
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprint_column(shingle_words: int = SHINGLE_WORDS):
    """``fingerprint`` as a column function."""
    return text_column(lambda texts: pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64()), "bigint")


def _children(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the values with ``bit`` set begin in each node's range of the sorted values."""
    one = np.uint64(1 << bit)
    first = (values[low] & ~np.uint64((1 << (bit + 1)) - 1)) | one
    return np.clip(np.searchsorted(values, first), low, high)


def _leaves(left, right, a0, a1, b0, b1, max_bits):
    """All pairs of the given ranges that differ in at most ``max_bits`` bits."""
    width, count = b1 - b0, (a1 - a0) * (b1 - b0)
    at = np.repeat(np.arange(len(count)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    i, j = a0[at] + nth // width[at], b0[at] + nth % width[at]
    near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
    return i[near], j[near]


def near_pairs(left: np.ndarray, right: np.ndarray, max_bits: int, head_bits: int, head: int = 32):
    """Index pairs of two sorted arrays of 64-bit values within ``max_bits`` bits, in batches.

    Both tries are walked together.  At most ``head_bits`` of the differing
    bits may lie in the first ``head`` levels.
    """
    if not len(left) or not len(right):
        return
    todo = [(0, *(np.array([x]) for x in (0, len(left), 0, len(right), 0)))]
    while todo:
        level, a0, a1, b0, b1, errors = todo.pop()
        small = (a1 - a0) * (b1 - b0) <= LEAF_PAIRS if level < 64 else np.ones(len(a0), bool)
        if small.any():
            own = [x[small] for x in (a0, a1, b0, b1)]
            pairs = np.cumsum((own[1] - own[0]) * (own[3] - own[2]))
            for cut in np.split(np.arange(len(own[0])), np.searchsorted(pairs, np.arange(1 << 21, pairs[-1], 1 << 21))):
                if len(cut):
                    yield _leaves(left, right, *(x[cut] for x in own), max_bits)
            a0, a1, b0, b1, errors = (x[~small] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            continue
        bit = 63 - level
        am, bm = _children(left, a0, a1, bit), _children(right, b0, b1, bit)
        nodes = [
            np.concatenate(x)
            for x in zip(
                (a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1), (am, a1, b0, bm, errors + 1), strict=True
            )
        ]
        budget = head_bits if level < head else max_bits
        alive = (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= budget)
        nodes = [x[alive] for x in nodes]
        for i in range(0, len(nodes[0]), NODE_PAIRS_AT_ONCE):
            todo.append((level + 1, *(x[i : i + NODE_PAIRS_AT_ONCE] for x in nodes)))


def forest(n: int, links) -> np.ndarray:
    """For each of ``n`` items the smallest item it hangs together with, over batches of links."""
    label = np.arange(n)
    for i, j in links:
        while len(i):
            a, b = label[i], label[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    return label


def _block_links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that hold together what is near in one block: its own values, and those with its neighbours'."""
    rows = rows.sort_values(["own", "value"], ascending=[False, True])
    value = rows["value"].to_numpy().astype(np.int64).view(np.uint64)
    n = int(rows["own"].sum())
    own, other = np.sort(value[:n]), np.sort(value[n:])
    nodes = np.concatenate([rows["node"].to_numpy()[:n][np.argsort(value[:n])], rows["node"].to_numpy()[n:][np.argsort(value[n:])]])
    head_bits = max_bits // 2 if rows["turn"].iloc[0] == 0 else max_bits - max_bits // 2 - 1

    def links():
        yield from near_pairs(own, own, max_bits, head_bits)
        for i, j in near_pairs(own, other, max_bits, head_bits):
            yield i, j + n

    label = forest(len(nodes), links())
    hung = label != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[hung], "b": nodes[label[hung]]})


def near_links(values: DataFrame, max_bits: int = MAX_BITS, per_block: int = PER_BLOCK) -> DataFrame:
    """Links (a, b) between nodes whose values differ in at most ``max_bits`` bits.

    ``values`` has distinct bigint ``value`` and a bigint ``node``.  Enough
    links are returned to hold together all that is linked, not every pair, so
    a large group of near copies gives no more links than it has members.
    """
    count = values.count()
    depth = max(0, math.ceil(math.log2(max(count, 1) / per_block)))
    parts = []
    for turn in (0, 1):
        head_bits = max_bits // 2 if turn == 0 else max_bits - max_bits // 2 - 1
        if head_bits < 0:
            continue
        value = F.col("value") if turn == 0 else F.shiftleft("value", 32).bitwiseOR(F.shiftrightunsigned("value", 32))
        masks = [sum(1 << b for b in bits) for k in range(min(head_bits, depth) + 1) for bits in combinations(range(depth), k)]
        top = F.shiftrightunsigned(value, 64 - depth) if depth else F.lit(0).cast("bigint")
        near = values.select(F.lit(turn).alias("turn"), "node", value.alias("value"), top.alias("top"), F.explode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("mask"))
        near = near.withColumn("block", F.col("top").bitwiseXOR(F.col("mask"))).where("block <= top")
        parts.append(near.select("turn", "block", "node", "value", (F.col("mask") == 0).alias("own")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("turn", "block").applyInPandas(lambda pdf: _block_links(pdf, max_bits), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Rows (key, value, component): each document's fingerprint and the smallest key of its group.

    Null and empty texts have fingerprint zero and are linked like any other.
    Documents without a key (null) belong to the group of their fingerprint.
    """
    prints = staged(docs.select(F.col(key).cast("bigint").alias(key), fingerprint_column(shingle_words)(F.col(text)).alias("value")), "fingerprints")
    same = staged(prints.groupBy("value").agg(F.min(key).alias("node")), "fingerprint-classes")
    joined = components(near_links(same.where("node IS NOT NULL"), max_bits))
    groups = same.join(joined, "node", "left").select("value", F.coalesce("component", "node").alias("component"))
    return prints.join(groups, "value").select(key, "value", "component")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep of every group the document with the smallest key, with all its columns."""
    groups = near_duplicate_groups(docs, key, text)
    dropped = groups.where(F.col(key) != F.col("component")).select(F.col(key).alias("_dropped"))
    return docs.join(dropped, docs[key] == dropped["_dropped"], "left_anti")
