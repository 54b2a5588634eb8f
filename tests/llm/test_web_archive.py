"""Web archives: what is written can be read back whole."""

from __future__ import annotations

import gzip
import hashlib

from civicflow.llm import web_archive
from civicflow.session import new_workspace

LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9


def test_round_trip(spark):
    rows = [
        (5, "http://a.example/x y\r\nInjected: 1", LONG), (2, None, LONG), (9, "http://b.example/", LONG), (9, "http://b.example/", LONG),
        (1, "u", None), (3, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u", "z" * 99), (8, "u", "z" * 99), (10, "u", "y" * 100), (11, "u", "y" * 100), (12, "u", "x" * 300_000),
    ]
    path = new_workspace(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, file_bytes=1000)
    got = web_archive.read_archives(spark, path, with_payload=True).collect()
    first = {}
    for page_id, _, page in sorted(rows, key=lambda r: r[0]):
        first.setdefault(page, page_id)
    expected = []
    for page_id, _, page in rows:
        payload = (page or "").encode()
        original = first[page] if len(payload) >= 100 else page_id
        revisit = original != page_id
        expected.append((page_id, "revisit" if revisit else "response", original if revisit else None, hashlib.sha256(payload).hexdigest(), len(payload), None if revisit else payload))
    key = lambda r: (r[0], r[1])
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload) or (b"" if r.payload is not None else None)) for r in got), key=key) == sorted(expected, key=key)
    assert {r.url for r in got if r.page_id == 5} == {"http://a.example/x%20y%20Injected:%201"}


def test_pages_without_an_id_of_their_own_get_different_record_ids(spark):
    rows = [(1, "http://a.example/", LONG), (1, "http://a.example/", LONG), (None, "u", LONG), (None, "u", "short"), (2, "u", LONG)]
    path = new_workspace(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    headers = [h for f in files for h, _ in web_archive.parse_archive(bytes(f.content))]
    assert len({h["warc-record-id"] for h in headers}) == len(rows)
    assert [h["warc-refers-to-target-uri"] for h in headers if h["warc-type"] == "revisit"] == ["http://a.example/"]
    got = web_archive.read_archives(spark, path).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got) == [(0, "response", None)] * 2 + [(1, "response", None)] * 2 + [(2, "revisit", 1)]


def test_archives_of_one_member_a_record(spark):
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\n\r\n\r\n\r\n\r\n"
    content = gzip.compress(record) + gzip.compress(record)
    assert [(h["warc-type"], b) for h, b in web_archive.parse_archive(content)] == [("response", b"\r\n\r\n")] * 2
    assert len(list(web_archive.parse_archive(record * 3))) == 3


def test_runs_of_large_pages_make_no_huge_file(spark):
    # Small pages first, then large ones, each with a text of its own.
    rows = [(i, "u", f"{i} " * (40 if i < 900 else 4000)) for i in range(1000)]
    path = new_workspace(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path, file_bytes=200_000)
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    sizes = [len(gzip.decompress(bytes(f.content))) for f in files]
    assert max(sizes) < 4 * 200_000 and web_archive.read_archives(spark, path).count() == 1000


def test_empty_table(spark):
    path = new_workspace(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archive.read_archives(spark, path).count() == 0
