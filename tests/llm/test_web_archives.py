"""Web archives written and read back, and the ZIP directory in both of its forms."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

import pyarrow as pa
import pytest

from layerflow.llm import web_archives as wa

# Pages made up for the test: copies, short copies, odd addresses, nulls and a repeated key.
LONG = "<p>shared " + "é" * 60 + "</p>"
PAGES = [
    (5, "https://a.example/1", LONG), (3, "https://b.example/ü?q=1\r\nX: y", LONG), (8, None, LONG), (3, "https://again.example/", LONG),
    (1, "https://a.example/2", "short"), (2, "https://a.example/3", "short"), (4, "https://a.example/4", None), (6, "", ""),
    (7, "https://a.example/5", "\r\n\r\nWARC/1.1\r\n" * 20_000), (None, "https://a.example/6", LONG),
]


def test_archives_return_every_page(spark, scratch, monkeypatch):
    monkeypatch.setattr(wa, "RECORDS_PER_TASK", 2)
    path = os.path.join(scratch, "archive")
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id bigint, url string, html string, digest string")
    wa.write_archive(pages.repartition(2), path, package_bytes=400)
    got = {}
    for r in wa.read_archive(spark, path).collect():
        got.setdefault(r["key"], []).append(r)
    assert sum(map(len, got.values())) == len(PAGES)
    for key, _, html in PAGES:
        payload = (html or "").encode()
        for r in got[None if key is None else str(key)]:
            revisit = key in (5, 8)
            assert (r["record_type"], r["refers_to"]) == (("revisit", "3") if revisit else ("response", None))
            assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert r["payload"] is None if revisit else bytes(r["payload"]) == payload
    packages = [f for f in os.listdir(path) if f.endswith(".zip")]
    assert len(packages) > 2
    # Other programs can read the packages too.
    with zipfile.ZipFile(os.path.join(path, packages[0])) as z:
        assert z.testzip() is None and z.namelist() == [wa.ARCHIVE, wa.INDEX]


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    path = os.path.join(scratch, "archive")
    wa.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert wa.read_archive(spark, path).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_members_are_found_in_both_forms_of_the_directory(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    out = io.BytesIO()
    out.write(b"something in front")
    with zipfile.ZipFile(out, "a") as z:
        z.writestr("packed.txt", "p" * 50, zipfile.ZIP_DEFLATED)
        for i in range(3):
            z.writestr(f"däta/{i}", f"member {i} " * 9, zipfile.ZIP_STORED)
        z.comment = b"PK a comment"
    data = out.getvalue()
    assert (wa.END64 in data) == (limit == 10)
    members = wa.stored_members(pa.BufferReader(data), len(data))
    assert {n: data[a : a + s].decode() for n, (a, s) in members.items()} == {f"däta/{i}": f"member {i} " * 9 for i in range(3)}


def test_damaged_records_are_refused():
    row = {"key": "1", "url": "u", "payload": b"page text", "digest": hashlib.sha256(b"page text").hexdigest(), "refers_to": None}
    record = wa.warc_record(row)
    assert wa.parse_record(record)["payload"] == b"page text"
    with pytest.raises(ValueError, match="damaged"):
        wa.parse_record(record.replace(b"page text", b"page TEXT"))
