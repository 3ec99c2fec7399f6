"""WARC archives written and read by all tasks, with large payloads in chunks.

Payloads first become a stored table of chunks: record and chunk number, the chunk's bytes, and the SHA-1 and length of
the payload so far.  The last chunk of a record thus carries the digest of the whole payload, and later steps handle a
chunk at a time.  Only the task that cuts a payload holds all of it, as the one table cell that it came in.

Each chunk is a WARC segment of its own (``continuation`` records, as the format provides) with a digest of its block, so
the segments of a record may lie in any order and in different files.  Spark's text writer stores them, gzipped, in any file
system it can reach; the version line that starts each record also separates the rows when reading.  A payload that
contains that line is cut inside it.

Equal payloads of at least 1000 bytes are stored once, with the largest page id; the others are ``revisit``
records that refer to it.  A NULL payload is empty, a NULL URL is left out.  Every row is a record of its own:
repeated page ids stay repeated, and a page without an id is stored whole and read back without one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import BATCH_BYTES, batch, ready, stored

CHUNK_BYTES = 1 << 20
REVISIT_BYTES = 1000
VERSION = b"WARC/1.1\r\n"
_VERSION = re.compile(re.escape(VERSION))
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_RECORD = re.compile(rb"<(urn:page:(-?[0-9]+|null):[0-9]+)(?::[0-9]+)?>")

CHUNKS = pa.schema([("record", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()), ("number", pa.int32()), ("bytes", pa.binary()),
                    ("digest", pa.string()), ("length", pa.int64()), ("payload_bytes", pa.int64())])
SEGMENTS = pa.schema([("record", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("number", pa.int32()), ("length", pa.int64()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def chunks(payload: bytes | memoryview, size: int = CHUNK_BYTES) -> Iterator[tuple[int, bytes, str, int]]:
    """(chunk number from 1, bytes, SHA-1 so far, length so far); an empty payload is one empty chunk."""
    payload, digest, number, begin = memoryview(payload), hashlib.sha1(), 0, 0
    while begin < len(payload) or not number:
        end = min(begin + size, len(payload))
        if at := _VERSION.search(payload, begin, end + len(VERSION)):
            end = min(end, at.start() + len(VERSION) // 2)
        digest.update(payload[begin:end])
        number += 1
        yield number, payload[begin:end].tobytes(), digest.hexdigest(), end
        begin = end


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the chunk table from (record, page_id, url, payload), in batches of bounded size."""
    for b in batches:
        rows, held = [], 0
        for row in range(b.num_rows):
            record, page, url = (b.column(k)[row].as_py() for k in range(3))
            payload = b.column(3)[row].as_buffer() or b""
            for number, data, digest, length in chunks(payload):
                rows.append((record, page, url, number, data, digest, length, len(memoryview(payload))))
                held += len(data)
                if held >= BATCH_BYTES:
                    yield batch(CHUNKS, zip(*rows, strict=True))
                    rows, held = [], 0
        if rows:
            yield batch(CHUNKS, zip(*rows, strict=True))


def chunk_table(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """The stored chunks of every row's payload, with the columns of ``CHUNKS``; ``record`` numbers the rows."""
    ready(pages.sparkSession)
    rows = pages.select(F.monotonically_increasing_id().alias("record"), F.col(page_id).cast("long"), F.col(url), F.col(payload).cast("binary"))
    schema = "record long, page_id long, url string, number int, bytes binary, digest string, length long, payload_bytes long"
    return stored(rows.mapInArrow(_cut, schema), "warc-chunks")


def _name(page: int | None, record: int) -> str:
    return f"urn:page:{'null' if page is None else page}:{record}"


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A WARC record as text, without the blank lines that end it, for each chunk."""
    for b in batches:
        rows = []
        for record, page, url, number, data, digest, length, size, refers_to, response, date in zip(*(c.to_pylist() for c in b.columns), strict=True):
            name, revisit, http = _name(page, record), refers_to is not None, b""
            if revisit or number == 1:
                head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>", "Content-Type: application/http;msgtype=response"]
                if url is not None:
                    head.append("WARC-Target-URI: " + _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url))
                if revisit:
                    head += [f"WARC-Refers-To: <{_name(refers_to, response)}>", f"WARC-Profile: {_PROFILE}"]
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
            else:
                head = ["WARC-Type: continuation", f"WARC-Record-ID: <{name}:{number}>", f"WARC-Segment-Origin-ID: <{name}>"]
                if length == size:
                    head.append(f"WARC-Segment-Total-Length: {size}")
            if not revisit and (number > 1 or length < size):
                head.append(f"WARC-Segment-Number: {number}")
            if length == size:
                head.append(f"WARC-Payload-Digest: sha1:{digest}")
            block = http + data
            head += [f"WARC-Date: {date}", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}", f"Content-Length: {len(block)}"]
            rows.append(b"".join([VERSION, "\r\n".join(head).encode(), b"\r\n\r\n", block]))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["value"])


def write_archive(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one WARC record per row below ``path``, a new folder; ``date`` is the records' WARC-Date."""
    cut = chunk_table(pages, page_id, url, payload)
    key = ["digest", "payload_bytes"]
    last = cut.where("length = payload_bytes").select("record", "page_id", *key)
    # Stored, so that its true size is known and a payload that very many pages have can be split when joined.
    common = stored(last.where(f"payload_bytes >= {REVISIT_BYTES}").groupBy(*key)
                    .agg(F.max(F.struct("page_id", "record")).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-payloads")
    revisits = last.join(common, key).where("kept.page_id <> page_id").select("record", F.col("kept.page_id").alias("refers_to"), F.col("kept.record").alias("response"))
    revisits = stored(revisits, "warc-revisits")  # where they are few, Spark then moves them and not the chunks
    # Of a revisit only the last chunk's row stays, which has the digest of the whole payload, and none of its bytes.
    rows = cut.join(revisits, "record", "left").where("refers_to is null or length = payload_bytes")
    rows = rows.withColumn("bytes", F.when(F.col("refers_to").isNull(), F.col("bytes")).otherwise(F.lit(b"")))
    (rows.select(*CHUNKS.names, "refers_to", "response", F.lit(date)).mapInArrow(_segments, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each segment says of its record, its block checked against its digest."""
    for b in batches:
        out = []
        for segment in b.column(0).to_pylist():
            if not segment:
                continue
            lines, _, block = segment.partition(b"\r\n\r\n")
            head = dict(line.split(b": ", 1) for line in lines.split(b"\r\n"))
            block = block[:int(head[b"Content-Length"])]
            origin = _RECORD.match(head.get(b"WARC-Segment-Origin-ID", head[b"WARC-Record-ID"]))
            if hashlib.sha1(block).hexdigest() != head[b"WARC-Block-Digest"][5:].decode():
                raise ValueError(f"record {origin[1].decode()}: a block is incomplete or changed")
            kind, size = head[b"WARC-Type"].decode(), None
            if kind != "continuation":
                http, _, block = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
            refers_to = _RECORD.match(head[b"WARC-Refers-To"])[2] if kind == "revisit" else None
            out.append((origin[1].decode(), None if origin[2] == b"null" else int(origin[2]), head[b"WARC-Target-URI"].decode() if b"WARC-Target-URI" in head else None,
                        int(head.get(b"WARC-Segment-Number", 1)), len(block), size, head[b"WARC-Payload-Digest"][5:].decode() if b"WARC-Payload-Digest" in head else None,
                        None if kind == "continuation" else kind, None if refers_to is None else int(refers_to)))
        yield batch(SEGMENTS, zip(*out, strict=True) if out else [[]] * len(SEGMENTS))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to)`` of every page record of an archive.

    Blocks are checked against their digests; a record that lacks a segment fails the job.
    """
    ready(spark)
    rows = spark.read.option("lineSep", VERSION.decode()).text(path).select(F.col("value").cast("binary"))
    schema = ("record string, page_id long, url string, number int, length long, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    records = rows.mapInArrow(_read, schema).groupBy("record").agg(
        *[F.max(c).alias(c) for c in columns], F.sum("length").alias("held"), F.count("*").alias("segments"), F.max("number").alias("last"))
    whole = F.expr("payload_digest is not null and (record_type = 'revisit' or held = payload_bytes and segments = last)")
    return records.where(F.when(whole, True).otherwise(F.raise_error(F.concat("record", F.lit(" lacks a segment"))))).select(*columns)
