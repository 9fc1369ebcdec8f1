"""Packing documents into as few sequences of fixed length as possible.

Only lengths matter for packing, and there are no more different lengths than
tokens in a sequence.  So the number of pieces of each length is counted on
the cluster, a plan of patterns (which lengths share a sequence, and how many
times) is made from those counts, and every piece then finds its place from
its rank among the pieces of its length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.staging import staged, text_column
from layerflow.llm.tokens import byte_level_ids

CAPACITY, END_ID = 2048, 0
# Pieces ranked together by one task, about.
RANKED_TOGETHER = 50_000


class Complements:
    """Sums of one, two or three available lengths, looked up by the gap they fill exactly.

    Counts only go down, so a sum that cannot be made once is never tried again.
    """

    def __init__(self, counts: np.ndarray):
        self.left = counts
        self.known: dict[tuple[int, int], tuple[int, ...] | None] = {}

    def available(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[x] >= lengths.count(x) for x in lengths)

    def _search(self, gap: int, size: int) -> tuple[int, ...] | None:
        if size == 1:
            return (gap,) if self.left[gap] else None
        firsts = np.flatnonzero(self.left[:gap])[::-1]
        if size == 2:
            fits = firsts[(self.left[gap - firsts] > (gap - firsts == firsts))]
            return (int(fits[0]), gap - int(fits[0])) if len(fits) else None
        for first in firsts.tolist():
            rest = self.find(gap - first, 2)
            if rest and self.available((first, *rest)):
                return (first, *rest)
        return None

    def find(self, gap: int, size: int) -> tuple[int, ...] | None:
        """``size`` available lengths with the sum ``gap``."""
        at = (gap, size)
        if at not in self.known or (self.known[at] and not self.available(self.known[at])):
            self.known[at] = self._search(gap, size)
        return self.known[at]

    def fill(self, gap: int) -> tuple[int, ...] | None:
        """The fewest lengths, three at most, that fill ``gap`` exactly."""
        return next((found for size in (1, 2, 3) if gap and (found := self.find(gap, size))), None)


def packing_plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths, times) that use up all pieces; ``counts[x]`` pieces have length ``x``.

    Sequences begin with the longest piece left.  If one to three pieces fill
    the gap exactly, they do; else the longest piece that fits is added (best
    fit) and the search goes on with the smaller gap.
    """
    left = counts.astype(np.int64).copy()
    index, plan = Complements(left), []
    while left.any():
        pattern: list[int] = []
        gap = capacity
        while gap:
            exact = index.fill(gap) if pattern else None
            fitting = np.flatnonzero(left[: gap + 1])
            add = exact or ((int(fitting[-1]),) if len(fitting) else ())
            if not add:
                break
            for x in add:
                left[x] -= 1
            pattern += add
            gap -= sum(add)
        more = min(left[x] // pattern.count(x) for x in set(pattern))
        for x in pattern:
            left[x] -= more
        plan.append((tuple(pattern), int(more) + 1))
    return plan


def place_function(plan: list[tuple[tuple[int, ...], int]]):
    """A column function (length, rank) -> struct(sequence_id, offset) for a plan."""
    slots, first = [], 0
    used: dict[int, int] = {}
    for pattern, times in plan:
        offset = 0
        for x in pattern:
            slots.append((x, used.get(x, 0), first, offset))
            used[x] = used.get(x, 0) + times
            offset += x
        first += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    starts = table[:, 0] << 48 | table[:, 1]

    def places(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = (np.asarray(x.to_numpy(zero_copy_only=False), np.int64) for x in (length, rank))
        at = np.searchsorted(starts, n << 48 | r, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(table[at, 2] + r - table[at, 1]), pa.array(table[at, 3])], ["sequence_id", "offset"])

    return lambda length, rank: F.arrow_udf(places, "struct<sequence_id: bigint, offset: bigint>")(length, rank)


def pack(pieces: DataFrame, keys: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to every piece; all other columns stay.

    ``keys`` order the pieces and must tell them apart.  Lengths lie between 1
    and ``capacity``; others raise an error, as does a null length.  The
    table is read three times, so pass one that is stored.
    """
    rows = pieces.groupBy(F.col(length).alias("x")).agg(F.count(F.lit(1)).alias("n")).limit(capacity + 1).collect()
    if any(r["x"] is None or not 1 <= r["x"] <= capacity for r in rows):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    for r in rows:
        counts[r["x"]] = r["n"]
    place = place_function(packing_plan(counts, capacity))
    shares = max(1, math.ceil(int(counts.sum()) / RANKED_TOGETHER))
    # Pieces of one length are ranked in shares, so that a common length is no single task.
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(*keys), F.lit(shares)))
    inside = shared.withColumn("_rank", F.row_number().over(Window.partitionBy(length, "_share").orderBy(*keys)) - 1)
    sizes = shared.groupBy(F.col(length).alias("_length"), F.col("_share").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_length").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_length", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = inside.join(offsets, (F.col(length) == F.col("_length")) & (F.col("_share") == F.col("_of")))
    placed = ranked.withColumn("_place", place(F.col(length).cast("bigint"), F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def _pieces(path: str, end_id: int, capacity: int, texts: list[str]) -> pa.Array:
    starts, blobs, counts = [], [], [0]
    for text in texts:
        ids = np.append(byte_level_ids(path, text), np.uint32(end_id)).astype("<u4")
        cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        starts += cuts[:-1]
        blobs += [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        counts.append(len(starts))
    values = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(blobs, pa.binary())], ["start", "ids"])
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values)


def token_pieces(text: Column, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> Column:
    """A text's pieces as array of struct(start, ids), ids being little-endian 32-bit integers.

    The end id is appended.  Only what exceeds ``capacity`` is cut; then the
    first piece takes the remainder and all others are full.
    """
    return text_column(lambda texts: _pieces(tokenizer, end_id, capacity, texts), "array<struct<start: bigint, ids: binary>>")(text)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every piece of every document goes.

    Columns: the key, piece (from 0), start, length, ids_crc32 (checksum of
    the piece's ids), sequence_id, offset.  A null text is an empty one and
    still takes its end id; repeated documents are packed each for itself.
    """
    pieces = docs.select(F.col(key), F.posexplode(token_pieces(F.col(text), tokenizer, capacity)).alias("piece", "_p")).select(
        key, "piece", "_p.start", (F.length("_p.ids") / 4).cast("bigint").alias("length"), F.crc32("_p.ids").alias("ids_crc32")
    )
    return pack(staged(pieces, "token-pieces"), [key, "piece"], "length", capacity)
