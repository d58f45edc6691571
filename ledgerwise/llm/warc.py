"""WARC archives of web pages: write records in segments, read them back whole.

A page is stored as an HTTP response with chunked transfer framing. Long records
are split into a first record and continuation records, which may end up in any
file. Reading groups segments by the record they continue, orders them by number,
checks their total length and the payload's digest, and removes the framing.
Pages with equal payloads are stored once; the others refer to that record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.session import staged

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 2000

# A record ends with two line breaks.
RECORD_END = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[i:i + size]), payload[i:i + size]) for i in range(0, len(payload), size)]
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) != size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut off")
        at = end + 4 + size


def record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(page_id: int, url: str | None, payload: bytes, response_id: int, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    digest = payload_digest(payload)
    name = lambda i: f"<urn:page:{i}:{digest}>"
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    common = {"WARC-Record-ID": name(page_id), "WARC-Date": date, "WARC-Target-URI": uri,
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if page_id != response_id:
        return [record({"WARC-Type": "revisit", **common, "WARC-Profile": REVISIT_PROFILE,
                        "WARC-Refers-To": name(response_id)}, HTTP_HEAD)]
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        return [record({"WARC-Type": "response", **common}, block)]
    records, last = [], -(-len(block) // segment_bytes)
    for number in range(1, last + 1):
        part = block[(number - 1) * segment_bytes:number * segment_bytes]
        fields = {"WARC-Type": "response", **common} if number == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{digest}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": name(page_id),
            "WARC-Segment-Total-Length": len(block) if number == last else None}
        records.append(record({**fields, "WARC-Segment-Number": number}, part))
    return records


def _writer(date: str, segment_bytes: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                out = []
                for row in batch.slice(low, 500).to_pylist():
                    out += page_records(row["page_id"], row["url"], row["payload"], row["response_id"], date, segment_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    return write


def write_archives(pages: DataFrame, path: str, min_shared_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files into the new folder ``path``.

    A null html is an empty payload. Of the pages with equal payloads of at least
    ``min_shared_bytes``, the one with the largest id is stored whole and the
    others as revisits. Rows with a null id are left out.
    """
    payloads = (pages.where("page_id is not null")
                .select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
                .withColumn("digest", F.sha1("payload")))
    # Read back, so that both sides are shuffled for the join and a payload of very many pages is split.
    stored = staged(payloads.groupBy("digest").agg(F.max("page_id").alias("response_id")), "payloads")
    own = F.when(F.octet_length("payload") < min_shared_bytes, F.col("page_id")).otherwise(F.col("response_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (payloads.join(stored, "digest").select("page_id", "url", "payload", own.alias("response_id"))
     .mapInArrow(_writer(date, segment_bytes), "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(path))


_FIELDS = ("WARC-Type", "WARC-Record-ID", "WARC-Segment-Origin-ID", "WARC-Refers-To", "WARC-Target-URI",
           "WARC-Payload-Digest", "WARC-Segment-Number", "WARC-Segment-Total-Length")
_NAMES = ("type", "record_id", "origin_id", "refers_to", "uri", "digest", "segment", "total_bytes")
_PARSED = "type string, record_id string, origin_id string, refers_to string, uri string, digest string, " \
          "segment int, total_bytes long, block binary"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, by their stated lengths."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(head["Content-Length"])
        if data[at:at + 4] != RECORD_END.encode():
            raise ValueError(f"record {head.get('WARC-Record-ID')} does not end where it says")
        row = {name: head.get(field) for name, field in zip(_NAMES, _FIELDS)}
        row["segment"] = int(row["segment"]) if row["segment"] else None
        row["total_bytes"] = int(row["total_bytes"]) if row["total_bytes"] else None
        yield row | {"block": data[end + 4:at]}
        at += 4


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([(n, pa.string()) for n in _NAMES[:6]] + [("segment", pa.int32()), ("total_bytes", pa.int64()),
                                                                ("block", pa.binary())])
    for batch in batches:
        for content in batch.column(0):
            yield pa.RecordBatch.from_pylist(list(parse_records(gzip.decompress(content.as_py()))), schema=kinds)


def joined(segments: list[dict]) -> bytes:
    """The block of a record from its segments; raises if any is missing."""
    segments = sorted(segments, key=lambda s: s["segment"] or 1)
    block = b"".join(s["block"] for s in segments)
    if len(segments) > 1 or segments[0]["segment"]:
        if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)):
            raise ValueError("a segment is missing")
        if segments[-1]["total_bytes"] != len(block):
            raise ValueError("the segments do not have the stated total length")
    return block


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            rows = batch.slice(low, 500).to_pylist()
            payloads = []
            for row in rows:
                body = joined(row["segments"]).partition(b"\r\n\r\n")[2]
                payloads.append(dechunked(body) if row["type"] == "response" else None)
                if payloads[-1] is not None and f"sha1:{payload_digest(payloads[-1])}" != row["digest"]:
                    raise ValueError(f"the payload of {row['record_id']} is damaged")
            columns = [pa.array([r[c] for r in rows], pa.string()) for c in ("record_id", "type", "refers_to", "uri", "digest")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(payloads, pa.binary())],
                                             names=["record_id", "type", "refers_to", "uri", "digest", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole records of the archives in ``path``: id, type, ``refers_to``, uri, digest and payload.

    Revisits have a null payload. A missing segment, a wrong length or a wrong
    digest raises an error. Copies of a segmented record count once.
    """
    parts = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, _PARSED)
    segment = F.struct("segment", "total_bytes", "block")
    names = ["record_id", "type", "refers_to", "uri", "digest"]
    whole = parts.where("segment is null").select(*names, F.array(segment).alias("segments"))
    split = (parts.where("segment is not null").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
             .agg(*[F.max(F.when(F.col("segment") == 1, F.col(n))).alias(n) for n in names[1:]],
                  F.collect_set(segment).alias("segments")))
    return whole.union(split).mapInArrow(
        _restore, "record_id string, type string, refers_to string, uri string, digest string, payload binary")
