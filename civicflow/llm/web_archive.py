"""Writing web pages to WARC archives that hold equal payloads once, and reading them.

Before writing, the pages' headers are grouped by payload digest.  The page with
the smallest id of each group is stored as a response; the others become revisit
records that refer to it and carry no payload.  Archives are written by Spark's
text writer, whose line end is the WARC record end, so they land in any store
that Spark can write to.  Each file is one gzip stream.

Every record gets a random id, as pages may share theirs or have none.  Page ids
stand in two header fields of our own, which other readers skip; those find a
revisit's original by its URL and date.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.staging import stage

RECORD_END = "\r\n\r\n"
# Uncompressed size that archive files are planned for.
FILE_BYTES = 64 * 2**20
# A reader hands records on whenever it holds this much.
SLICE_BYTES = 16 * 2**20
# Pages over this many times the average size go to files of their own, so that a run of them makes no huge file.
LARGE = 4
# Payloads below this size are always stored: a revisit record would not be smaller.
LEAST_SHARED = 100
# Header fields for the id of a record's page, and of the page that a revisit repeats.
PAGE_FIELD, ORIGINAL_FIELD = "Page-ID", "Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _uri(url: Column) -> Column:
    """A URL that fits one header line; ``about:blank`` if there is none."""
    return F.coalesce(F.nullif(F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20"), F.lit("")), F.lit("about:blank"))


def resolve_revisits(pages: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Add ``payload, payload_digest, payload_bytes, original_id, original_url`` to ``page_id, url``.

    ``original_id`` is null for pages that are stored themselves: those with the
    smallest ``page_id`` of equal payloads, and all with small payloads.  Only
    digests that occur more than once are joined back to the pages.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).alias("payload_bytes"))
    headers = rows.where(F.col("payload_bytes") >= least_shared).select("page_id", "url", "payload_digest")
    shared = headers.groupBy("payload_digest").agg(F.count("*").alias("pages"), F.min("page_id").alias("original_id"), F.min_by("url", "page_id").alias("original_url"))
    originals = stage(shared.where("pages > 1").drop("pages"), "warc-originals")
    revisit = F.col("page_id") > F.col("original_id")
    joined = rows.join(originals, "payload_digest", "left")
    return joined.withColumn("original_url", F.when(revisit, F.col("original_url"))).withColumn("original_id", F.when(revisit, F.col("original_id")))


def write_archives(pages: DataFrame, path: str, at: datetime | None = None, least_shared: int = LEAST_SHARED, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row of ``page_id, url, html`` to new archives in the folder ``path``.

    A null ``html`` is an empty payload.  ``at`` is the capture time in the
    headers, now by default.  Rows that share a ``page_id`` get one record each,
    as do rows without one, which are never revisits.
    """
    when = (at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = resolve_revisits(pages, least_shared)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n"))
    is_revisit = F.col("original_id").isNotNull()
    block = F.when(is_revisit, http).otherwise(F.concat(http, "payload"))
    revisit_lines = F.concat(
        F.lit(f"{ORIGINAL_FIELD}: "), F.col("original_id"), F.lit("\r\nWARC-Refers-To-Target-URI: "), _uri(F.col("original_url")),
        F.lit(f"\r\nWARC-Refers-To-Date: {when}\r\nWARC-Profile: {REVISIT_PROFILE}\r\n"),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:uuid:"), F.uuid(), F.lit(f">\r\n{PAGE_FIELD}: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), _uri(F.col("url")), F.lit(f"\r\nWARC-Date: {when}\r\n"),
        F.coalesce(F.when(is_revisit, revisit_lines), F.lit("")),
        F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit("\r\n\r\n"), F.col("block"),
    )
    size = pages.agg(F.count("*").alias("rows"), F.sum(F.octet_length("html")).alias("bytes"), F.max(F.octet_length("html")).alias("most")).first()
    average = max((size["bytes"] or 0) / max(size["rows"], 1), 1)
    large = F.col("payload_bytes") > LARGE * average
    groups = [(~large, average)] + ([(large, size["most"])] if (size["most"] or 0) > LARGE * average else [])
    for group, bytes_each in groups:
        writer = rows.where(group).withColumn("block", block).select(record.alias("value")).write.mode("append")
        most_records = min(max(1, int(file_bytes / bytes_each)), 10**9)
        writer.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", most_records).text(path)


def _unpacked(content: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """An archive's bytes in small parts, plain or from gzip members one after another."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    stream = zlib.decompressobj(wbits=31)
    for at in range(0, len(content), step):
        packed = content[at : at + step]
        while packed:
            yield stream.decompress(packed)
            packed = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(wbits=31)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of one archive, one record in memory at a time."""
    parts, data = _unpacked(content), bytearray()

    def more() -> bool:
        part = next(parts, None)
        data.extend(part or b"")
        return part is not None

    while data or more():
        if (end := data.find(b"\r\n\r\n")) < 0:
            if more():
                continue
            if data.strip():
                raise ValueError("archive ends within a record's headers")
            return
        lines = data[:end].decode("utf-8").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        stop = start + int(headers["content-length"])
        while len(data) < stop + len(RECORD_END) and more():
            pass
        yield headers, bytes(data[start:stop])
        del data[: stop + len(RECORD_END)]


def _page(headers: dict[str, str], field: str) -> int | None:
    number = headers.get(field.lower())
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_digest, payload_bytes`` of every record in ``path``.

    Digest and size are those of the full payload: computed from what a response
    holds, and taken from the headers of a revisit, which holds none.
    ``with_payload`` adds the payload, null for revisits.
    """

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"][: 6 + with_payload]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for headers, block in parse_archive(content):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if headers["warc-type"] == "revisit":
                        size = int(http.rpartition(b"Content-Length:")[2])
                        digest, payload = headers["warc-payload-digest"].removeprefix("sha256:"), None
                    else:
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    row = (_page(headers, PAGE_FIELD), headers["warc-target-uri"], headers["warc-type"], _page(headers, ORIGINAL_FIELD), digest, size)
                    rows.append(row + ((payload,) if with_payload else ()))
                    held += 100 + len(payload or b"") * with_payload
                    if held > SLICE_BYTES:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long" + ", payload binary" * with_payload
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, schema)
