"""Web pages in WARC records inside ZIP packages, written and read in parallel.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, in
which every record is compressed on its own, and ``indexes/index.jsonl``, which
says where each record lies.  Since stored members are byte ranges of the
package, a record is read by its position: the directory at the end of the
package leads to the index, the index to the record, and nothing is unpacked.

Executors write and read the packages themselves, on any file system that
Arrow knows.  A task that runs again writes new files; only those named in the
``packages`` table, which Spark commits with the job, belong to the archive.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE, INDEX, PACKAGES = "archive/data.warc.gz", "indexes/index.jsonl", "packages"
# A task starts another package beyond this size.
PACKAGE_BYTES = 1 << 30
# Payloads shorter than this are stored again whenever they occur.
SHARED_BYTES = 100
# Records read by one task of a package, and the gap that one read may span.
RECORDS_PER_TASK, READ_BYTES = 2_000, 8 << 20

PACKAGE_SCHEMA = "package string, records bigint"
ENTRY_SCHEMA = "package string, block bigint, at bigint, length bigint"
RECORD_SCHEMA = (
    "key string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)
# Signatures and fixed sizes of the ZIP structures.
END, END64_LOCATOR, END64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"
END_SIZE, LOCATOR_SIZE, END64_SIZE, ENTRY_SIZE, LOCAL_SIZE = 22, 20, 56, 46, 30
LONGEST_COMMENT, FULL16, FULL32 = 0xFFFF, 0xFFFF, 0xFFFFFFFF


# Records ------------------------------------------------------------------------


def record_id(key: str | None) -> str:
    return f"<urn:page:{quote(key, safe='')}>" if key is not None else "<urn:page>"


def key_of(identifier: str) -> str | None:
    name, found, key = identifier.strip("<>").partition("urn:page:")
    return unquote(key) if found else None


def warc_record(row: dict) -> bytes:
    """One page as a WARC record: a response with its payload, or a revisit that names the page having it."""
    payload, revisit = row["payload"], row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(row["key"]),
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Refers-To": record_id(row["refers_to"]) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The page in a WARC record.  A response whose payload does not match its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest, revisit = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    url = fields.get("warc-target-uri")
    return {
        "key": key_of(fields["warc-record-id"]),
        "url": url,
        "record_type": fields["warc-type"],
        "refers_to": key_of(fields["warc-refers-to"]) if revisit else None,
        "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


# Packages -----------------------------------------------------------------------


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie, by name: first byte and length.

    Reads only the directory at the end of the file, in its 64-bit form where
    the file has one, and the short header in front of each member.
    """
    tail_at = max(0, size - END_SIZE - LONGEST_COMMENT - LOCATOR_SIZE)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file")
    count, directory_size, directory_at = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - LOCATOR_SIZE) : end].startswith(END64_LOCATOR):
        (end64_at,) = struct.unpack_from("<Q", tail, end - LOCATOR_SIZE + 8)
        end64 = file.read_at(END64_SIZE, end64_at)
        if not end64.startswith(END64):
            raise ValueError("damaged ZIP64 directory")
        count, directory_size, directory_at = struct.unpack_from("<QQQ", end64, 32)
    directory = file.read_at(directory_size, directory_at)
    members, at = {}, 0
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("damaged ZIP directory")
        method, packed, whole = struct.unpack_from("<H8xII", directory, at + 10)
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", directory, at + 28)
        (header_at,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + ENTRY_SIZE :][:name_size].decode("utf-8")
        extra = directory[at + ENTRY_SIZE + name_size :][:extra_size]
        whole, packed, header_at = _wide(extra, whole, packed, header_at)
        at += ENTRY_SIZE + name_size + extra_size + comment_size
        if method == zipfile.ZIP_STORED:
            header = file.read_at(LOCAL_SIZE, header_at)
            if not header.startswith(LOCAL):
                raise ValueError(f"damaged ZIP member {name}")
            members[name] = (header_at + LOCAL_SIZE + sum(struct.unpack_from("<HH", header, 26)), whole)
    return members


def _wide(extra: bytes, *values: int) -> list[int]:
    """The values, with those that did not fit 32 bits taken from the ZIP64 field of ``extra``."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == FULL32 else v for v in values]
        at += 4 + size
    return list(values)


def _write_package(rows: Iterator[dict], folder: str, package_bytes: int) -> Iterator[dict]:
    """Write rows into as many packages as their size asks for; yield each package's name and record count."""
    system, path = _file_system(folder)
    row = next(rows, None)
    while row is not None:
        name, index, size = f"{uuid.uuid4().hex}.zip", [], 0
        with system.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                while row is not None and size < package_bytes:
                    packer = zlib.compressobj(wbits=31)
                    packed = packer.compress(warc_record(row)) + packer.flush()
                    archive.write(packed)
                    index.append(json.dumps({"key": row["key"], "offset": size, "length": len(packed)}))
                    size += len(packed)
                    row = next(rows, None)
            package.writestr(INDEX, "\n".join(index))
        yield {"package": name, "records": len(index)}


def write_archive(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", text: str = "html", package_bytes: int = PACKAGE_BYTES
) -> None:
    """Write every page as a WARC record into ZIP packages under ``path``.

    The payload is the text in UTF-8, null counting as empty.  Of pages with
    equal payloads of 100 bytes or more the one with the smallest key holds the
    payload and the others refer to it; rows that repeat that key hold it again.
    A row without a key is stored with its payload.  Other columns are ignored.
    """
    payload = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where((F.length("payload") >= SHARED_BYTES) & F.col("id").isNotNull())
    first = shared.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("id") != F.col("first"), F.col("first").cast("string"))
    rows = rows.join(first, "digest", "left").select(
        F.col("id").cast("string").alias("key"), "url", "payload", "digest", refers.alias("refers_to")
    )
    system, folder = _file_system(path)
    system.create_dir(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = _write_package((row for b in batches for i in range(len(b)) for row in b.slice(i, 1).to_pylist()), path, package_bytes)
        yield pa.RecordBatch.from_pylist(list(written), pa.schema([("package", pa.string()), ("records", pa.int64())]))

    rows.mapInArrow(write, PACKAGE_SCHEMA).write.parquet(f"{path.rstrip('/')}/{PACKAGES}")


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Where every record of the archive lies: package, first byte and length, in blocks of neighbouring records."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _file_system(path)
        for name in (n for b in batches for n in b.column("package").to_pylist()):
            place = f"{folder}/{name}"
            with system.open_input_file(place) as file:
                members = stored_members(file, file.size())
                start, size = members[INDEX]
                lines = [json.loads(line) for line in file.read_at(size, start).splitlines()]
            begin = members[ARCHIVE][0]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * len(lines)),
                    pa.array([i // RECORDS_PER_TASK for i in range(len(lines))], pa.int64()),
                    pa.array([begin + x["offset"] for x in lines], pa.int64()),
                    pa.array([x["length"] for x in lines], pa.int64()),
                ],
                ["package", "block", "at", "length"],
            )

    packages = spark.read.schema(PACKAGE_SCHEMA).parquet(f"{path.rstrip('/')}/{PACKAGES}")
    return packages.select("package").repartition("package").mapInArrow(entries, ENTRY_SCHEMA)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive under ``path``, read by its position.

    Returns key, url (as written in the record), record_type, refers_to,
    payload_bytes and payload_digest of the full payload, and the payload, which
    is null for a revisit.
    """
    packages = spark.read.schema(PACKAGE_SCHEMA).parquet(f"{path.rstrip('/')}/{PACKAGES}")
    records = packages.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    # The index is small beside the records, so its size cannot tell how many tasks to read them with.
    tasks = max(spark.sparkContext.defaultParallelism, -(-records // RECORDS_PER_TASK))
    index = archive_index(spark, path).repartition(tasks, "package", "block").sortWithinPartitions("package", "at")
    target = pa.schema([(f.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in RECORD_SCHEMA.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _file_system(path)
        opened, file = None, None
        for batch in batches:
            spans = batch.to_pylist()
            while spans:
                # Neighbouring records of a package come with one read.
                first, n = spans[0], 1
                while n < len(spans) and spans[n]["package"] == first["package"] and spans[n]["at"] + spans[n]["length"] - first["at"] <= READ_BYTES:
                    n += 1
                if first["package"] != opened:
                    opened, file = first["package"], system.open_input_file(f"{folder}/{first['package']}")
                last = spans[n - 1]
                data = file.read_at(last["at"] + last["length"] - first["at"], first["at"])
                cut = ((s["at"] - first["at"], s["length"]) for s in spans[:n])
                yield pa.RecordBatch.from_pylist([parse_record(zlib.decompress(data[a : a + size], 31)) for a, size in cut], target)
                spans = spans[n:]

    return index.mapInArrow(read, RECORD_SCHEMA)
