"""Write web pages as WARC archives and read them back.

Each page is an HTTP response in chunked transfer framing. Responses longer than a segment
are split over continuation records, which carry the first record's id and their number; the
last one carries the total length. A payload that another page already has is written as a
revisit record, without the payload. Reading puts segments together again, checks their
total length and removes the transfer framing.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import over_batches
from tessera.session import run_dir, table_path

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 10_000  # with SEGMENT_BYTES, bounds the archive that a task reads at a time
LEAST_REVISIT = 100
PAGE_ID = re.compile(r"<?urn:page:(-?[0-9]+)")  # ids that this module gives; other archives have others
RECORDS = "page_id long, record_type string, refers_to long, record_id string, url string, digest string, segment int, total long, block binary"
PAGES = "page_id long, record_type string, refers_to long, record_id string, url string, payload_bytes long, payload_digest string, payload binary"


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _page_records(page: int, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    name = f"urn:page:{page}#{uuid.uuid4()}"
    common = {"WARC-Target-URI": "".join((url or "").split()) or None, "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}", "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Refers-To": f"<urn:page:{refers_to}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **common}, block)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    last = (len(block) - 1) // SEGMENT_BYTES
    for i in range(last + 1):
        origin = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}/{i}>", "WARC-Segment-Origin-ID": f"<{name}>"}
        headers = origin if i else {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", **common}
        split = {"WARC-Segment-Number": i + 1 if last else None, "WARC-Segment-Total-Length": len(block) if i == last and i else None}
        yield _record(headers | split, block[i * SEGMENT_BYTES:(i + 1) * SEGMENT_BYTES])


def _write(batch: pa.RecordBatch) -> pa.Table:
    rows = zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to")), strict=True)
    return pa.table({"record": pa.array([r for row in rows for r in _page_records(*row)], pa.binary())})


def _headers(head: bytes) -> dict[str, str]:
    """Header lines after the first, by name in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(record_id: str | None) -> int | None:
    own = PAGE_ID.match(record_id or "")
    return int(own[1]) if own else None


def _parse(archive: bytes) -> Iterator[tuple]:
    """The response, revisit and continuation records of an unpacked archive."""
    at = archive.find(b"WARC/")
    while at >= 0:
        end = archive.index(b"\r\n\r\n", at)
        headers = _headers(archive[at:end])
        block = archive[end + 4:end + 4 + int(headers["content-length"])]
        at = archive.find(b"WARC/", end + 4 + len(block))
        if headers["warc-type"] in ("response", "revisit", "continuation"):
            origin = headers.get("warc-segment-origin-id", headers["warc-record-id"])
            yield (_page(origin), headers["warc-type"], _page(headers.get("warc-refers-to")), origin.strip("<>"), headers.get("warc-target-uri"),
                   headers.get("warc-payload-digest"), int(headers.get("warc-segment-number", 0)), int(headers.get("warc-segment-total-length", 0)), block)


def _unpacked(content: bytes) -> bytes:
    """All members of a gzip file; archives often have one for each record."""
    parts = []
    while content:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data.lstrip(b"\0")
    return b"".join(parts)


def _table(rows: list[tuple], fields: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(f.split() for f in fields.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names=names)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            records = list(_parse(_unpacked(content.as_py())))
            for i in range(0, len(records), 500):
                yield from _table(records[i:i + 500], RECORDS).to_batches()


def _join_segments(table: pa.Table) -> pa.Table:
    """The whole record of one origin, or nothing but its id if segments are missing."""
    rows = sorted(table.to_pylist(), key=lambda r: r["segment"])
    block = b"".join(r["block"] for r in rows)
    whole = [r["segment"] for r in rows] == list(range(1, len(rows) + 1)) and rows[-1]["total"] == len(block)
    first = rows[0]
    return _table([(first["page_id"], "response", None, first["record_id"], first["url"], first["digest"], 0, len(block), block if whole else None)], RECORDS)


def _decode(batch: pa.RecordBatch) -> pa.Table:
    rows = []
    for r in batch.to_pylist():
        size = digest = payload = None
        if r["block"] is not None:
            head, _, body = r["block"].partition(b"\r\n\r\n")
            headers = _headers(head)
            if r["record_type"] == "revisit":
                length = headers.get("content-length", "")
                size, digest = int(length) if length.isdecimal() else None, (r["digest"] or "").removeprefix("sha256:") or None
            else:
                payload = _unchunked(body) if headers.get("transfer-encoding", "").lower() == "chunked" else body
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        rows.append((r["page_id"], r["record_type"], r["refers_to"], r["record_id"], r["url"], size, digest, payload))
    return _table(rows, PAGES)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages (page_id, url, html)`` to gzip archives in ``path``.

    Of equal payloads of at least 100 bytes, the page with the smallest ``page_id`` is written
    in full and the others as revisits of it. A missing ``html`` is an empty payload; rows
    without ``page_id`` are left out; repeated rows are written each.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.where("page_id is not null").withColumn("digest", F.sha2("payload", 256))
    first = pages.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    pages = pages.join(first.where("first < last").drop("last"), "digest", "left")
    pages = pages.withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first")))
    records = pages.mapInArrow(over_batches(_write), "record binary")
    # The text writer puts the bytes down as they are; a record ends with two line breaks.
    (records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives in ``path``: ``page_id, record_type`` (response or revisit),
    ``refers_to`` (the page that a revisit repeats), ``record_id, url, payload_bytes,
    payload_digest`` (SHA-256) and ``payload`` (null for revisits). A record with missing segments
    has no payload, size or digest. Archives that others wrote can be read too: their pages have no
    ``page_id`` or ``refers_to``, their revisits the digest that the archive states, and records
    of other kinds are left out."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(_read, RECORDS)
    joined = records.where("segment > 0").groupBy("record_id").applyInArrow(_join_segments, RECORDS)
    return records.where("segment = 0").union(joined).mapInArrow(over_batches(_decode), PAGES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new archives and describe each page as read back from them."""
    path = run_dir(spark, "web_archive")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
