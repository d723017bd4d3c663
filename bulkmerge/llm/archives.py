"""Web pages in compressed WARC archives (.warc.zst), and the way back.

Every record is a Zstandard frame of its own, so that it can be read alone; small pages still compress well because all
frames use one dictionary, built from a sample of the records and stored in the skippable frame that opens each archive.
A payload that several pages share is stored once: the other pages become revisit records that refer to it.

Archives are written and read by Spark's text source, which reaches every store that Spark does, commits whole files only
and cuts large archives into parts. What it puts between two lines is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import at_most
from .storage import small_or_shuffled

#: Payloads of at least so many bytes are stored once.
REVISITED_BYTES = 0
#: Records that the dictionary is built from, bytes taken of each, and the dictionary's size.
SAMPLED_RECORDS, SAMPLED_BYTES, DICTIONARY_BYTES = 2_000, 1 << 14, 112_640
LEVEL = 3

#: Opening bytes of the frame that holds the dictionary, and an empty skippable frame.
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
BETWEEN = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_COLUMNS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(payload: bytes) -> str:
    """The digest of a payload as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the page `refers_to` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, url),
        "WARC-Date": date,
        # Control characters would end the line; they are percent-encoded, as addresses need anyway.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Profile": REVISIT_PROFILE if refers_to is not None else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


def parsed(data: bytes) -> tuple:
    """A record as a row of PAGE_COLUMNS; a response whose payload does not match its digest raises an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    response = fields["warc-type"] == "response"
    if response and sha1_base32(payload) != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return (
        number("page-id"), fields.get("warc-target-uri"), fields["warc-type"], number("refers-to-page-id"),
        int(_fields(http)["content-length"]), digest, payload if response else None,
    )


def compressed(data: bytes, compressor: zstandard.ZstdCompressor) -> bytes:
    """The data as one frame in which BETWEEN does not occur."""
    frame = compressor.compress(data)
    if BETWEEN not in frame:
        return frame
    # Text that does not compress stands in the frame as it is. Ending a block inside BETWEEN parts it there.
    stream = compressor.compressobj(size=len(data))
    parts, start = [], 0
    while (at := data.find(BETWEEN, start)) >= 0:
        parts += [stream.compress(data[start : at + 4]), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)]
        start = at + 4
    frame = b"".join([*parts, stream.compress(data[start:]), stream.flush()])
    if BETWEEN in frame:
        raise ValueError("a compressed record contains the bytes that part records")
    return frame


def build_dictionary(pages: DataFrame, date: str, records: int = SAMPLED_RECORDS) -> bytes:
    """A dictionary from the beginnings of about `records` records; empty where there are too few to learn from."""
    sample = at_most(pages.select("page_id", "url", F.substring("html", 1, SAMPLED_BYTES).alias("html")), records, "page_id", "url")
    begun = [record(p, u, (h or "").encode(), None, date) for p, u, h in sample.toLocalIterator()]
    size = min(DICTIONARY_BYTES, sum(map(len, begun)) // 10)
    try:
        return zstandard.train_dictionary(size, begun, k=256, d=8).as_bytes() if len(begun) > 10 else b""
    except zstandard.ZstdError:  # the records have too little in common
        return b""


def with_first_page(pages: DataFrame, least_bytes: int = REVISITED_BYTES) -> DataFrame:
    """(page_id, url, html, refers_to): `refers_to` is the least page_id with the same payload, null for that page."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    payload = F.when(F.octet_length("html") >= least_bytes, F.sha2("html", 256)).alias("payload")
    shared = (
        pages.select("page_id", payload)
        .filter("payload is not null")
        .groupBy("payload")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .select("payload", "first")
    )
    marked = pages.select("*", payload).join(small_or_shuffled(shared), "payload", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return marked.select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = REVISITED_BYTES) -> None:
    """Write a record per row of `pages` (page_id, url, html, ...) to archives in the new folder `path`.

    Each task writes one archive. Of equal payloads of at least `least_bytes` bytes, the one with the least page_id is
    a response and the others revisit it. A null html is an empty payload; a null url or page_id is left out of the
    record; rows that repeat the least page_id of their payload are responses too.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_dictionary(pages, date)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=True)
        if dictionary:
            frame = zstandard.ZstdCompressor(level=19).compress(dictionary)
            yield pa.record_batch({"frame": [DICTIONARY_FRAME + len(frame).to_bytes(4, "little") + frame]})
        for batch in batches:
            frames, held = [], 0
            for page_id, url, html, refers_to in zip(*batch.columns):
                payload = html.cast(pa.binary()).as_py()
                frames.append(compressed(record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date), compressor))
                held += len(frames[-1])
                if held > 1 << 22:
                    yield pa.record_batch({"frame": pa.array(frames, pa.binary())})
                    frames, held = [], 0
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})

    frames = with_first_page(pages, least_bytes).mapInArrow(archive, "frame binary")
    lines = frames.select(F.col("frame").cast("string"))
    lines.write.option("lineSep", BETWEEN.decode()).option("maxRecordsPerFile", 0).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives that `write_archives` wrote to `path`, as PAGE_COLUMNS.

    Payload sizes and digests are those of the full payload; a revisit has no payload of its own.
    """
    lines = spark.read.option("lineSep", BETWEEN.decode()).text(path)
    frames = lines.select(F.col("value").cast("binary").alias("frame"))
    # All archives of a folder open with the same dictionary, so the first one found is enough.
    opening = frames.first()
    opening = bytes(opening["frame"]) if opening else b""
    dictionary = zstandard.ZstdDecompressor().decompress(opening[8:]) if opening.startswith(DICTIONARY_FRAME) else b""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompressor = zstandard.ZstdDecompressor(dict_data=known)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            rows, held = [], 0
            for frame in batch.column(0):
                frame = frame.as_py()
                if frame and not frame.startswith(DICTIONARY_FRAME):
                    data = decompressor.decompressobj().decompress(frame)
                    rows.append(parsed(data))
                    held += len(data)
                if held > 1 << 24:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return frames.mapInArrow(records, PAGE_COLUMNS)
