"""Token ids in compact binary files, coded with asymmetric numeral systems.

All blocks share one static frequency table.  A block holds whole documents
and is coded by interleaved range coders (lanes) that write one stream of
words.  Checkpoints hold the coders' states every few steps, so that reading
can begin inside a block, and each block has a checksum.  Blocks are rows of a
Parquet table: a reader gives every task its own blocks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.llm.staging import staged, text_column
from layerflow.llm.tokens import word_encoder

# Frequencies add up to 2**SCALE_BITS; coder states stay at or above LOWEST between symbols.
SCALE_BITS, LOWEST = 20, np.uint64(1 << 31)
BLOCK_TOKENS, MAX_LANES, STEPS_PER_LANE, CHECKPOINT_STEPS = 1 << 18, 1024, 64, 64
WORD, SCALE = np.uint64(32), np.uint64(SCALE_BITS)
MAGIC = 0x534E4152
# Ids are staged in 16 bits.
LARGEST_ID = (1 << 16) - 1
BLOCKS = "block string, part int, first_key bigint, last_key bigint, keys array<bigint>, lengths array<bigint>, payload binary, checksum bigint"


def scaled_frequencies(counts: np.ndarray, bits: int = SCALE_BITS) -> np.ndarray:
    """Frequencies with the sum 2**bits, at least 1 for every id that occurs."""
    total, goal = int(counts.sum()), 1 << bits
    if not total:
        counts, total = np.ones(1, np.int64), 1
    if np.count_nonzero(counts) > goal:
        raise ValueError("more different ids than the frequency table has room for")
    out = np.where(counts > 0, np.maximum(1, (counts.astype(np.float64) * goal / total).astype(np.int64)), 0)
    while (rest := goal - int(out.sum())) != 0:
        if rest > 0:
            out[np.argmax(out)] += rest
        else:
            large = out > 1
            cut = np.minimum(out - 1, np.ceil(-rest * out / out[large].sum()).astype(np.int64)) * large
            over = np.cumsum(cut[np.argsort(-out, kind="stable")])
            order = np.argsort(-out, kind="stable")
            out[order] -= np.diff(np.minimum(over, -rest), prepend=0)
    return out.astype(np.uint64)


class Coder:
    """Encodes and decodes blocks of ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.of = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.of) - self.of
        self.symbol = np.repeat(np.arange(len(self.of), dtype=np.uint32), self.of.astype(np.int64))
        self.filler = int(np.argmax(self.of))

    def encode(self, ids: np.ndarray) -> bytes:
        n = len(ids)
        lanes = min(MAX_LANES, 1 << max(0, (n // STEPS_PER_LANE).bit_length() - 1)) if n else 1
        steps = -(-n // lanes)
        table = np.full(steps * lanes, self.filler, np.int64)
        table[:n] = ids
        table = table.reshape(steps, lanes)
        x = np.full(lanes, LOWEST, np.uint64)
        words, marks, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            f, below = self.of[table[step]], self.below[table[step]]
            full = x >= (((LOWEST >> SCALE) << WORD) * f)
            if full.any():
                words.append(x[full].astype("<u4"))
                written += len(words[-1])
                x[full] >>= WORD
            q = x // f
            x = (q << SCALE) + (x - q * f) + below
            if step % CHECKPOINT_STEPS == 0:
                marks.append((written, x.copy()))
        marks.reverse()
        head = np.array([MAGIC, n, lanes, len(marks), written], "<u8")
        places = np.array([written - w for w, _ in marks], "<u8")
        states = np.concatenate([s for _, s in marks]) if marks else np.zeros(0, np.uint64)
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
        return head.tobytes() + places.tobytes() + states.astype("<u8").tobytes() + stream.tobytes()

    def decode(self, payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from place ``first`` up to ``last`` (all by default), starting at the nearest checkpoint."""
        magic, n, lanes, marks, written = np.frombuffer(payload, "<u8", 5).astype(int).tolist()
        if magic != MAGIC:
            raise ValueError("not a token block")
        last = n if last is None else min(last, n)
        if first >= last:
            return np.zeros(0, np.uint32)
        mark = first // lanes // CHECKPOINT_STEPS
        places = np.frombuffer(payload, "<u8", marks, 40)
        x = np.frombuffer(payload, "<u8", lanes, 40 + 8 * (marks + mark * lanes)).astype(np.uint64)
        stream = np.frombuffer(payload, "<u4", written, 40 + 8 * marks * (1 + lanes)).astype(np.uint64)
        at, begin, end = int(places[mark]), mark * CHECKPOINT_STEPS, -(-last // lanes)
        out = np.empty((end - begin, lanes), np.uint32)
        low = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(end - begin):
            slot = x & low
            s = self.symbol[slot]
            out[step] = s
            x = self.of[s] * (x >> SCALE) + slot - self.below[s]
            empty = np.flatnonzero(x < LOWEST)
            if len(empty):
                x[empty] = (x[empty] << WORD) | stream[at : at + len(empty)]
                at += len(empty)
        return out.ravel()[first - begin * lanes : last - begin * lanes]


def _blocks(coder: Coder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, key, ids) into blocks: ascending keys of one part, closed once they are large enough."""
    part, keys, ids, size = None, [], [], 0
    names = [x.split()[0] for x in BLOCKS.split(", ")]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.int64()]

    def block() -> pa.RecordBatch:
        payload = coder.encode(np.concatenate(ids))
        row = [uuid.uuid4().hex, part, keys[0], keys[-1], keys, [len(x) for x in ids], payload, zlib.crc32(payload)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    for batch in batches:
        for own, key, blob in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if keys and (size >= BLOCK_TOKENS or own != part or (key is not None and keys[-1] is not None and key < keys[-1])):
                yield block()
                keys, ids, size = [], [], 0
            part = own
            keys.append(key)
            ids.append(np.frombuffer(blob, "<u2"))
            size += len(ids[-1])
    if keys:
        yield block()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for blob in batch.column(0):
            total += np.bincount(np.frombuffer(blob.as_buffer(), "<u2"), minlength=1 << 16)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of the key.

    ``path`` gets two tables: ``blocks`` and ``frequencies``.  The parts of
    the key's range and the keys inside them ascend; a null text is empty.
    Rows that repeat a key are documents of their own.  A tokenizer with more
    than 65,536 ids is refused.
    """
    if max(word_encoder(tokenizer).tokenizer.get_vocab(with_added_tokens=True).values(), default=0) > LARGEST_ID or end_id > LARGEST_ID:
        raise ValueError(f"token ids beyond {LARGEST_ID} do not fit the files")
    end = np.array([end_id], "<u4").tobytes()

    def short_ids(texts: list[str]) -> pa.Array:
        return pa.array([np.frombuffer(x + end, "<u4").astype("<u2").tobytes() for x in word_encoder(tokenizer).encode(texts)], pa.binary())

    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    ids = staged(ordered.select(F.spark_partition_id().alias("part"), "key", text_column(short_ids, "binary")(F.col("text")).alias("ids")), "token-ids", "zstd")
    # At most one row for each id of the vocabulary.
    rows = ids.select("ids").mapInArrow(_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    frequencies = scaled_frequencies(counts)
    table = docs.sparkSession.createDataFrame([(i, int(f)) for i, f in enumerate(frequencies)], "id int, frequency bigint")
    table.coalesce(1).write.parquet(f"{path}/frequencies")
    ids.mapInArrow(lambda batches: _blocks(Coder(frequencies), batches), BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (key, start, ids) of written documents; start counts the ids of all documents before.

    ids are little-endian 32-bit integers.  A block that does not match its
    checksum raises an error.
    """
    # One row for each id of the vocabulary.
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()
    frequencies = np.array([r["frequency"] for r in rows], np.uint64)
    blocks = spark.read.parquet(f"{path}/blocks")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                if zlib.crc32(row["payload"]) != row["checksum"]:
                    raise ValueError(f"damaged block at key {row['first_key']}")
                ids = coder.decode(row["payload"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                columns = [
                    pa.array([row["block_start"]] * len(ends), pa.int64()) , pa.array(row["keys"], pa.int64()), pa.array(starts, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["block_start", "key", "inside", "ids"])

    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    sizes = staged(blocks.select("block", "part", "first_key", "last_key", size.alias("size")), "block-sizes")
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each part of the key's range.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(Window.orderBy("part")).alias("part_start"))
    in_order = Window.partitionBy("part").orderBy(F.col("first_key").asc_nulls_first(), F.col("last_key").asc_nulls_first(), "block")
    in_part = sizes.select("block", "part", before(in_order).alias("before"))
    starts = in_part.join(parts, "part").select("block", (F.col("part_start") + F.col("before")).alias("block_start"))
    placed = blocks.join(starts, "block")
    return placed.mapInArrow(documents, "block_start bigint, key bigint, inside bigint, ids binary").select(
        "key", (F.col("block_start") + F.col("inside")).alias("start"), "ids"
    )
