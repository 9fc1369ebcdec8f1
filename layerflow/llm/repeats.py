"""Removing passages that another document already has, byte by byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller key.  Sorting every suffix of a corpus would move it many times
over, so the suffixes are thinned out first without missing a repeat:

1. Every string of 50 bytes names the part of it with the smallest hash.
   Neighbouring strings mostly name the same part; such a run of strings is
   one stretch.  Equal strings name equal parts, so a repeat can only be where
   a part occurs in several documents.
2. Equal stretches are repeats as a whole.  Where a part occurs in different
   stretches, typically at the ends of a copied passage, the strings inside
   them are sorted among those with the same part and compared with their
   neighbours.

Stretches are divided among tasks by the part's hash.  It is uniform, so no
sampled splitters are needed to make the ranges even, and equal strings never
meet across a boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.staging import in_slices, packed_rows, staged, text_column, unpacked_rows

LENGTH, PART = 50, 20
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
BYTES_AT_ONCE = 1 << 22


def _part_hashes(data: bytes) -> np.ndarray:
    """A 48-bit hash of the ``PART`` bytes at every place."""
    n = len(data) - PART + 1
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    h = words[:n] * _MIX[0]
    h ^= h >> np.uint64(29)
    h += words[8 : 8 + n]
    h *= _MIX[1]
    h ^= h >> np.uint64(32)
    h += words[PART - 8 : PART - 8 + n]
    h *= _MIX[2]
    return h >> np.uint64(16)


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[: len(h) - (width - size)], h[width - size :]) if width > size else h


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that name the same part: first string, last string, the part's hash."""
    count = len(data) - LENGTH + 1
    if count < 1:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    named = np.concatenate(
        [_smallest(_part_hashes(data[i : i + BYTES_AT_ONCE + LENGTH - 1]), LENGTH - PART + 1) for i in range(0, count, BYTES_AT_ONCE)]
    )
    first = np.concatenate([[0], np.flatnonzero(named[1:] != named[:-1]) + 1])
    return first, np.append(first[1:], count) - 1, named[first]


def stretch_hashes(data: bytes, first: np.ndarray, last: np.ndarray) -> list[int]:
    """A signed 64-bit hash of each stretch's text."""
    digest = xxhash.xxh3_64_intdigest
    return [digest(data[a : b + LENGTH]) - (1 << 63) for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _named_stretches(texts: list[str]) -> pa.Array:
    ends, parts, hashes = [0], [], []
    for data in map(_bytes, texts):
        first, last, part = stretches(data)
        own = np.array(stretch_hashes(data, first, last), np.int64)
        _, once = np.unique(own, return_index=True)
        parts.append(part[once].astype(np.int64))
        hashes.append(own[once])
        ends.append(ends[-1] + len(once))
    join = lambda x: pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([join(parts), join(hashes)], ["part", "stretch"]))


def _open_stretches(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The wanted stretches of each text, with their part's hash and their bytes."""
    out = []
    for text, some in zip(texts.to_pylist(), wanted.to_pylist(), strict=True):
        found = {}
        if some:
            data, some = _bytes(text), set(some)
            first, last, part = stretches(data)
            for a, b, p, h in zip(first.tolist(), last.tolist(), part.tolist(), stretch_hashes(data, first, last), strict=True):
                if h in some:
                    found[h] = {"part": p, "stretch": h, "bytes": data[a : b + LENGTH]}
        out.append(list(found.values()))
    return pa.array(out, pa.list_(pa.struct([("part", pa.int64()), ("stretch", pa.int64()), ("bytes", pa.binary())])))


def covered(data: bytes, whole: set[int], strings: dict[int, list[int]]) -> np.ndarray:
    """For every byte whether it is repeated.

    ``whole`` has the stretches that are repeated as they are, ``strings`` by
    stretch which of its strings are.
    """
    change = np.zeros(len(data) + 1, np.int64)
    first, last, _ = stretches(data)
    for a, b, h in zip(first.tolist(), last.tolist(), stretch_hashes(data, first, last), strict=True):
        if h in whole:
            change[a] += 1
            change[b + LENGTH] -= 1
        else:
            for i in strings.get(h, ()):
                change[a + i] += 1
                change[a + i + LENGTH] -= 1
    return np.cumsum(change[:-1]) > 0


def _without_repeats(texts: pa.Array, whole: pa.Array, strings: pa.Array) -> pa.Array:
    kept, spans = [], []
    for text, all_of, some_of in zip(*(x.to_pylist() for x in (texts, whole, strings)), strict=True):
        data = _bytes(text)
        if not (all_of or some_of):
            kept.append(data)
            spans.append([])
            continue
        places: dict[int, list[int]] = {}
        for x in some_of or ():
            places.setdefault(x["stretch"], []).append(x["at"])
        gone = covered(data, set(all_of or ()), places)
        kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
        spans.append([{"begin": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
    kinds = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, kinds)], ["kept", "spans"])


def repeated_stretches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, whole, partly): hashes of stretches that a smaller key has too, and of those to look into.

    Of equal stretches only the smallest key's is looked into; for the others
    the answer is known.
    """
    named = text_column(_named_stretches, "array<struct<part: bigint, stretch: bigint>>")
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.explode(named(F.col(text))).alias("x")).select("_key", "x.*")
    same_part = Window.partitionBy("part")
    previous = F.lag("stretch").over(same_part.orderBy("stretch", "_key"))
    earlier = F.lag("_key").over(same_part.orderBy("stretch", "_key"))
    seen = rows.select(
        "_key", "stretch",
        previous.eqNullSafe(F.col("stretch")).alias("again"), (earlier == F.col("_key")).alias("same_key"),
        (F.min("stretch").over(same_part) != F.max("stretch").over(same_part)).alias("varied"),
    )
    facts = seen.where("again OR varied").where("NOT (again AND coalesce(same_key, false))")
    return facts.groupBy("_key").agg(
        F.collect_list(F.when(F.col("again"), F.col("stretch"))).alias("whole"),
        F.collect_list(F.when(~F.col("again"), F.col("stretch"))).alias("partly"),
    )


def repeated_strings(own: DataFrame) -> DataFrame:
    """Rows (key, strings) with the repeated strings inside the stretches to look into: struct(stretch, at)."""
    def stretches_of(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        return in_slices(_open_stretches)(texts, wanted)

    kind = "array<struct<part: bigint, stretch: bigint, bytes: binary>>"
    found = own.where(F.size("partly") > 0).select("_key", F.explode(F.arrow_udf(stretches_of, kind).asNondeterministic()(F.col("_text"), F.col("partly"))).alias("x"))
    # The strings are listed only after their stretch has moved.
    moved = found.select("_key", "x.*").repartition("part")
    strings = moved.select(
        "_key", "part", "stretch",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.length("bytes") - LENGTH + 1), lambda i: F.substring("bytes", i, F.lit(LENGTH)))).alias("at", "string"),
    )
    before = F.lag("_key").over(Window.partitionBy("part", "string").orderBy("_key"))
    smallest = F.min("_key").over(Window.partitionBy("part", "string").orderBy("_key"))
    again = strings.withColumn("_before", before).withColumn("_first", smallest).where("_before IS NOT NULL AND _first < _key")
    return again.groupBy(F.col("_key").alias("_of")).agg(F.collect_list(F.struct("stretch", "at")).alias("strings"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``_kept`` (the remaining bytes) and ``_spans`` (removed runs of bytes, begin and end) to every document.

    A null text is empty; texts under 50 bytes and rows without a key stay
    whole.  Rows with the same key count as one document for others and do not
    repeat each other.
    """

    def remainder(texts: pa.Array, whole: pa.Array, strings: pa.Array) -> pa.Array:
        return in_slices(_without_repeats)(texts, whole, strings)

    known = staged(repeated_stretches(docs, key, text), "repeated-stretches")
    packed = packed_rows(docs, key, text)
    # Both uses of the joined texts read the same shuffled files.
    own = packed.where("_id IS NOT NULL").join(known, F.col("_id") == F.col("_key"), "left")
    rows = own.join(repeated_strings(own), F.col("_id") == F.col("_of"), "left").select(*packed.columns, "whole", "strings")
    rows = rows.unionByName(packed.where("_id IS NULL"), allowMissingColumns=True)
    result = F.arrow_udf(remainder, "struct<kept: binary, spans: array<struct<begin: bigint, end: bigint>>>").asNondeterministic()
    out = rows.withColumn("_result", result(F.col("_text"), F.col("whole"), F.col("strings")))
    return unpacked_rows(out, docs, text, F.col("_text"), F.col("_result.kept").alias("_kept"), F.col("_result.spans").alias("_spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out; a letter cut in half goes as a whole."""

    def readable(blobs: pa.Array) -> pa.Array:
        return pa.array([None if b is None else b.decode("utf-8", "ignore") for b in blobs.to_pylist()], pa.string())

    rows = without_repeats(docs, key, text)
    changed = F.when(F.size("_spans") > 0, F.arrow_udf(readable, "string")(F.col("_kept"))).otherwise(F.col(text))
    return rows.withColumn(text, changed).select(*docs.columns)
