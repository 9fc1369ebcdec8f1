"""Removing lines that say again what an earlier line said.

Lines are compared as sets of words.  A line goes if an earlier one, by
document key and line number, has a Jaccard similarity of 0.8 or more.  Two
such lines must share one of their few rarest words, so every line is listed
under those (its prefix), and lines that meet there are compared only if their
lengths, 128-bit signatures of their words, and the places and number of the
words they met at still allow the similarity.  A word that occurs only once in
all texts brings no lines together and is not listed.  The search tells words apart by
32 bits of their hashes, which can only bring more lines together; whether two
lines are similar is decided on the words themselves, and whether their words
are all the same on 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.staging import in_slices, packed_rows, staged, unpacked_rows

SIMILARITY = 0.8
# Words share 2**SLOT_BITS slots; how frequent a word is taken to be depends on the most frequent one in its slot.
SLOT_BITS = 22
# Every set is first compared with the earliest under so many of its rarest words.
FIRST_WORDS = 2
# What an entry says of its set, besides where the set first occurs.
FACTS = ("size", "low", "high")
BYTES_AT_ONCE = 1 << 17

_RANDOM = np.random.default_rng(1)
# Letters are hashed alike in both cases; blanks count as nothing.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_BYTE[_BLANK] = 0
_PLACE = _RANDOM.integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)
# Bytes this far apart in a word would otherwise count alike.
_STRETCH = np.uint64(0x9E3779B97F4A7C16)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and a 64-bit hash of every blank-separated word, A-Z lower-cased."""
    text = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~_BLANK[text]])
    first = np.flatnonzero(inside[1:] & ~inside[:-1])
    if not len(first):
        return first, np.zeros(0, np.uint64)
    place = np.arange(first[0], len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    weight = _PLACE[place & 4095]
    if len(place) and place.max() > 4095:
        weight = weight + (place >> 12).astype(np.uint64) * _STRETCH
    sums = np.add.reduceat(_BYTE[text[first[0] :]] * weight, first - first[0])
    return first, _mixed(sums)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper 32 bits, enough to count words and to look for similar lines."""
    return (hashes >> np.uint64(32)).astype(np.int64)


def pieces(texts: list[bytes | None]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """The texts joined to pieces of about BYTES_AT_ONCE, cut between lines.

    With each piece come the text and the line number of each of its lines.
    """
    parts, owners, lines, size = [], [], [], 0
    for i, text in enumerate(texts):
        text, at, line = text or b"", 0, 0
        while at <= len(text):
            end = text.find(b"\n", at + BYTES_AT_ONCE)
            part = text[at : end if end >= 0 else len(text)]
            count = part.count(b"\n") + 1
            parts.append(part)
            owners.append(np.full(count, i))
            lines.append(np.arange(line, line + count))
            at, line, size = at + len(part) + 1, line + count, size + len(part)
            if size >= BYTES_AT_ONCE:
                yield b"\n".join(parts), np.concatenate(owners), np.concatenate(lines)
                parts, owners, lines, size = [], [], [], 0
    if parts:
        yield b"\n".join(parts), np.concatenate(owners), np.concatenate(lines)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of word hashes, merged over some pieces before they leave the task."""

    def merged(words: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate(words), return_inverse=True)
        return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)

    def rows() -> pa.RecordBatch:
        found, n = merged(words, counts)
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["word", "n"])

    words, counts, waiting = [], [], 0
    for batch in batches:
        for data, _, _ in pieces(batch.column(0).to_pylist()):
            found, n = np.unique(_short(word_hashes(data)[1]), return_counts=True)
            words.append(found)
            counts.append(n)
            waiting += len(found)
            if waiting > 4_000_000:
                yield rows()
                words, counts, waiting = [], [], 0
    if words:
        yield rows()


def frequency_classes(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each slot of word hashes a class from 0 (rare) up that grows with the logarithm of the words' count in all texts."""
    counts = docs.select(F.col(text).cast("string").cast("binary")).mapInArrow(_word_counts, "word bigint, n bigint")
    slot = F.shiftright("word", 32 - SLOT_BITS).cast("int").alias("slot")
    frequent = counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").groupBy(slot).agg(F.max("n").alias("n"))
    # At most one small row for each slot.
    found = frequent.select("slot", F.least(F.floor(F.log2("n") * 3), F.lit(127)).cast("tinyint").alias("class")).toArrow()
    classes = np.zeros(1 << SLOT_BITS, np.uint8)
    classes[found["slot"].to_numpy()] = found["class"].to_numpy()
    return classes


def line_sets(classes: np.ndarray, similarity: float = SIMILARITY):
    """A column function: text -> array of its lines with a word.

    Each has its number, the id of its word set, a signature (low, high), the
    size of the set and its rarest words, as hashes, under which it is listed; a
    word that no other line can have is null.  A bit of the signature tells
    whether an odd number of the words belongs to it.
    """
    fields = {"line": pa.int32(), "words_id": pa.int64(), "low": pa.int64(), "high": pa.int64(), "size": pa.int32(), "words": pa.list_(pa.int32())}
    kind = "array<struct<line: int, words_id: bigint, low: bigint, high: bigint, size: int, words: array<int>>>"

    def lines_of(data: bytes, owners: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, pa.StructArray]:
        first, hashes = word_hashes(data)
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        short = _short(hashes)
        keys = (((np.searchsorted(ends, first).astype(np.int64) << 7) | classes[short >> (32 - SLOT_BITS)]) << 32) | short
        order = np.argsort(keys)
        if ((np.diff(keys[order]) == 0) & (np.diff(hashes[order]) != 0)).any():
            order = np.lexsort((hashes, keys))
        keys, hashes = keys[order], hashes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (hashes[1:] != hashes[:-1])
        keys, hashes = keys[new], hashes[new]
        line = keys >> 39
        begin = np.flatnonzero(np.diff(line, prepend=-1))
        if not len(begin):
            return np.zeros(0, np.int64), pa.array([], pa.struct(fields))
        ids = np.add.reduceat(_mixed(hashes), begin).astype(np.int64)
        bits, upper = np.int64(1) << (keys & 63), (keys & 64) > 0
        low, high = (np.bitwise_xor.reduceat(np.where(side, bits, 0), begin) for side in (~upper, upper))
        sizes = np.diff(np.append(begin, len(keys)))
        listed = _prefix(sizes, similarity, np.ceil).astype(np.int64)
        rare = keys[np.arange(len(keys)) - np.repeat(begin, sizes) < np.repeat(listed, sizes)]
        # Class 0 holds only words that occur once.
        words = pa.array(rare.astype(np.uint32).view(np.int32), pa.int32(), mask=(rare >> 32) & 127 == 0)
        words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(listed)), pa.int32()), words)
        at = line[begin]
        columns = [pa.array(numbers[at], pa.int32()), pa.array(ids), pa.array(low), pa.array(high), pa.array(sizes, pa.int32()), words]
        return owners[at], pa.StructArray.from_arrays(columns, list(fields))

    def run(texts: pa.Array) -> pa.Array:
        owners, rows = zip(*(lines_of(*p) for p in pieces(texts.to_pylist())), strict=True)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1)), pa.int32()), pa.concat_arrays(rows))

    def sliced(texts: pa.Array) -> pa.Array:
        return in_slices(run)(texts) if len(texts) else pa.array([], pa.list_(pa.struct(fields)))

    return lambda text: F.arrow_udf(sliced, kind).asNondeterministic()(text.cast("string").cast("binary"))


def _prefix(size, similarity: float, ceil=F.ceil):
    """How many of the rarest words a set is listed under."""
    return size - ceil(size * similarity - 1e-9) + 1


def _words_ids(lines: pa.Array) -> pa.Array:
    """For each line the id that ``line_sets`` gives its words."""
    ids = [int(np.add.reduce(_mixed(np.unique(word_hashes(x)[1]))).astype(np.int64)) for x in lines.to_pylist()]
    return pa.array(ids, pa.int64())


def _shares(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Jaccard similarity of the words of two lines."""

    def share(a: bytes, b: bytes) -> float:
        one, two = set(a.lower().split()), set(b.lower().split())
        both = len(one & two)
        return both / (len(one) + len(two) - both)

    return pa.array(map(share, ones.to_pylist(), others.to_pylist()), pa.float64())


def _possible(one: dict[str, Column], two: dict[str, Column], similarity: float) -> Column:
    """Whether sets can be similar by their sizes, and by the bits in which their signatures differ."""
    total = one["size"] + two["size"]
    differing = F.bit_count(one["low"].bitwiseXOR(two["low"])) + F.bit_count(one["high"].bitwiseXOR(two["high"]))
    return (F.least(one["size"], two["size"]) >= F.greatest(one["size"], two["size"]) * similarity - 1e-9) & (
        differing <= total * (1 - similarity) / (1 + similarity) + 1e-9
    )


def _alike(pairs: DataFrame, sets: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Of pairs (late, early) of set ids those similar enough: rows (late, early_at, share).

    Only here are lines read again, and only those of the pairs.  Documents that
    share a key have several lines at one place; the id tells which is meant.
    """
    places = sets.select("words_id", "x.at")
    pairs = staged(pairs, "line-pairs")
    wanted = staged(places.join(pairs.select(F.explode(F.array("late", "early")).alias("words_id")).distinct(), "words_id"), "paired-places")

    def ids(texts: pa.Array) -> pa.Array:
        return in_slices(_words_ids)(texts) if len(texts) else pa.array([], pa.int64())

    def shares(ones: pa.Array, others: pa.Array) -> pa.Array:
        return in_slices(_shares)(ones, others)

    texts = lines.join(wanted.select("at.key").distinct(), "key", "left_semi")
    texts = texts.select("key", F.posexplode(F.split("text", "\n")).alias("line", "words")).select(F.struct("key", "line").alias("at"), F.col("words").cast("binary").alias("words"))
    texts = texts.join(wanted, "at").withColumn("own", F.arrow_udf(ids, "bigint").asNondeterministic()("words")).where("own = words_id")
    texts = staged(texts.select("words_id", "at", "words").dropDuplicates(["words_id"]), "paired-lines")
    found = pairs.join(texts.select(F.col("words_id").alias("late"), F.col("words").alias("a")), "late")
    found = found.join(texts.select(F.col("words_id").alias("early"), F.col("at").alias("early_at"), F.col("words").alias("b")), "early")
    share = F.arrow_udf(shares, "double").asNondeterministic()("a", "b")
    return found.select("late", "early_at", share.alias("share")).where(F.col("share") >= similarity)


def similar_sets(sets: DataFrame, lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For each word set with a similar earlier one: rows (late, early_at, share), the earliest among them.

    ``sets`` has words_id and x: at (where the set first occurs), low, high,
    size and words (the rarest, for this similarity); ``lines`` has the texts by
    key.  At first every set is compared with the earliest under each of its
    rarest words only.  In a large group of near copies most members find the
    first one so.  Then every set is compared with all that come before the
    earliest similar one it has, or before itself if it has none.
    """

    def listed(rows: DataFrame, words: Column, *more: str) -> DataFrame:
        # Flat columns shuffle in far fewer bytes.
        rows = rows.select("words_id", "x.at.key", "x.at.line", *more, "x.size", "x.low", "x.high", F.posexplode(words).alias("place", "word"))
        return rows.where("word IS NOT NULL")

    own = {c: F.col(c) for c in FACTS}
    first = F.first(F.struct("words_id", *FACTS)).over(Window.partitionBy("word").orderBy("key", "line"))
    near = listed(sets, F.slice(F.filter("x.words", lambda w: w.isNotNull()), 1, FIRST_WORDS)).withColumn("first", first).where("first.words_id <> words_id")
    near = near.where(_possible(own, {c: F.col(f"first.{c}") for c in FACTS}, similarity))
    near = near.select(F.col("words_id").alias("late"), F.col("first.words_id").alias("early")).distinct()
    settled = _alike(near, sets, lines, similarity)

    found = settled.groupBy(F.col("late").alias("words_id")).agg(F.min("early_at").alias("found"))
    found = found.select("words_id", F.col("found.key").alias("found_key"), F.col("found.line").alias("found_line"))
    entries = listed(sets.join(found, "words_id", "left"), F.col("x.words"), "found_key", "found_line")
    # Both sides use the same columns, so they read the same shuffled entries.
    one, two = ({c: F.col(f"{side}.{c}") for c in (*FACTS, "word", "place", "key", "line", "found_key", "found_line")} for side in ("late", "early"))
    at, until = (lambda x: (x["key"], x["line"])), (lambda x: (F.coalesce(x["found_key"], x["key"]), F.coalesce(x["found_line"], x["line"])))
    precedes = lambda a, b: (a[0] < b[0]) | ((a[0] == b[0]) & (a[1] < b[1]))
    # No set precedes what it found; asking so makes the early side use all columns as well.
    earlier = F.when(~precedes(at(two), until(two)), precedes(at(two), until(one)))
    meeting = entries.alias("late").join(entries.alias("early"), (one["word"] == two["word"]) & earlier & _possible(one, two, similarity))
    # A pair shares at most the words from the first one it met at on; and besides
    # those it met at, only words behind the prefix of one of the two.
    behind = F.greatest(*[x["size"] - _prefix(x["size"], similarity) for x in (one, two)])
    met = meeting.groupBy(F.col("late.words_id").alias("late"), F.col("early.words_id").alias("early")).agg(
        F.max(F.least(one["size"] - one["place"], two["size"] - two["place"])).alias("left"),
        (F.count(F.lit(1)) + F.max(behind)).alias("most"),
        F.max(one["size"] + two["size"]).alias("total"),
    )
    pairs = met.where(F.least("left", "most") >= F.col("total") * similarity / (1 + similarity) - 1e-9).select("late", "early")
    return settled.unionByName(_alike(pairs, sets, lines, similarity))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per line to remove: (key, line, first_key, first_line, share).

    ``line`` counts from 0, and ``first_*`` names the earliest similar line
    found.  Lines without words stay, as do null texts.  Rows without a key
    take no part; rows with the same key are one document.
    """
    found = line_sets(frequency_classes(docs, text), similarity)(F.col(text))
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.explode(found).alias("x"))
    # Joins on words_id would add this filter to some uses of the sets only, which then could not share shuffled files.
    rows = rows.where("x.words_id IS NOT NULL")
    at = F.struct(F.col("_key").alias("key"), "x.line").alias("at")
    sets = rows.select("x.words_id", F.struct(at, "x.low", "x.high", "x.size", "x.words").alias("x")).groupBy("words_id").agg(F.min("x").alias("x"))
    lines = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    similar = similar_sets(sets, lines, similarity).groupBy("late").agg(F.min("early_at").alias("early_at"), F.min_by("share", "early_at").alias("share"))
    first = sets.select("words_id", F.col("x.at").alias("own_at")).join(similar, F.col("words_id") == F.col("late"), "left").drop("late")
    found = rows.select("x.words_id", at).join(first, "words_id").where("early_at IS NOT NULL OR own_at < at")
    earliest = F.coalesce("early_at", "own_at")
    return found.select(
        F.col("at.key").alias(key), F.col("at.line").alias("line"),
        earliest["key"].alias(f"first_{key}"), earliest["line"].alias("first_line"), F.coalesce("share", F.lit(1.0)).alias("share"),
    )


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated lines; all rows and columns stay."""

    def kept(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), (set(g or ()) for g in gone.to_pylist()), strict=True)
        return pa.array(["\n".join(x for i, x in enumerate((t or "").split("\n")) if i not in g) if g else t for t, g in rows], pa.string())

    gone = staged(repeated_lines(docs, key, text), "repeated-lines").groupBy(F.col(key).alias("_key")).agg(F.collect_list("line").alias("_gone"))
    rows = packed_rows(docs, key, text).join(gone, F.col("_id") == F.col("_key"), "left")
    return unpacked_rows(rows, docs, text, F.arrow_udf(kept, "string").asNondeterministic()(F.col("_text"), F.col("_gone")))
