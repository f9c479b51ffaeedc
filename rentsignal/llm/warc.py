"""Writing pages to WARC archives and reading archives as a table of chunks.

Large payloads are never one row or one buffer: the writer cuts them into a response record and
continuation records, as the format provides, and the reader turns any archive into rows of record,
chunk number, bytes and the digest of the payload so far. Pages with equal payloads are stored once;
the others are revisit records that refer to the first.

Archives are written by Spark's text sink, whose line ending is the blank line that ends a WARC
record, and are gzipped, so that one task reads a file from its start to its end.
"""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

CHUNK_BYTES = 1 << 20
BLANK = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK
CHUNKS = ("record_id string, record_type string, chunk long, payload binary, payload_bytes long, "
          "payload_digest string, last boolean, refers_to string, intact boolean")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def pieces_of(data: bytes, size: int) -> Iterator[bytes]:
    """``data`` in pieces of at most ``size`` (4 or more) bytes that do not split a character."""
    at = 0
    while at < len(data) or not at:
        end = min(len(data), at + size)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        if end == len(data):
            return
        at = end


def page_records(page: int, url: str | None, html: str | None, first: int | None, date: str, chunk: int) -> Iterator[str]:
    """The records of a page, without their final blank line; ``first`` is the page whose payload it repeats."""
    data = (html or "").encode()
    digest = f"sha1:{base32(hashlib.sha1(data).digest())}"
    uri = quote(url or "about:blank", safe=string.punctuation)
    parts = list(pieces_of(data, chunk)) if first is None else [b""]
    for number, part in enumerate(parts, 1):
        name = f"<urn:page:{page}>" if number == 1 else f"<urn:page:{page}:{number}>"
        head = ["WARC/1.1", f"WARC-Record-ID: {name}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}"]
        if number == 1:
            head += [f"WARC-Payload-Digest: {digest}", f"WARC-Payload-Length: {len(data)}"]
        if first is not None:
            head += ["WARC-Type: revisit", f"WARC-Refers-To: <urn:page:{first}>",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        elif number == 1:
            head += ["WARC-Type: response", "Content-Type: application/http; msgtype=response"]
            part = HTTP_HEAD + part
        else:
            head += ["WARC-Type: continuation", f"WARC-Segment-Origin-ID: <urn:page:{page}>"]
        if len(parts) > 1:
            head.append(f"WARC-Segment-Number: {number}")
        if number == len(parts) > 1:
            head.append(f"WARC-Segment-Total-Length: {len(HTTP_HEAD) + len(data)}")
        head.append(f"Content-Length: {len(part)}")
        yield (("\r\n".join(head)).encode() + BLANK + part).decode()


def write_pages(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                date: str = "2000-01-01T00:00:00Z", chunk: int = CHUNK_BYTES) -> None:
    """Writes a record per page to gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads (a null one is empty) the one with the smallest id is a response, the
    others revisit it. A page without a URL gets ``about:blank``. No pages give a folder without records.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html")).withColumn("sha", F.sha1(F.col("html").cast("binary")))
    repeated = cut_lineage(rows.groupBy(F.col("sha").alias("same")).agg(F.min("page").alias("first"), F.count("page").alias("n"))
                           .where("n > 1").drop("n"))

    def records(batches):
        for batch in batches:
            for page, link, text, first in zip(*batch.columns):
                first = first.as_py()
                out = page_records(page.as_py(), link.as_py(), text.as_py(), None if first == page.as_py() else first, date, chunk)
                for record in out:
                    yield pa.RecordBatch.from_arrays([pa.array([record])], names=["value"])

    (rows.join(repeated, F.col("sha") == F.col("same"), "left").select("page", "url", "html", "first")
     .mapInArrow(records, "value string").write.option("lineSep", BLANK.decode()).option("compression", "gzip").text(path))


class _Stream:
    """The bytes of archives, from text rows that each lack the blank line after them."""

    def __init__(self, rows: Iterator[bytes]):
        self.rows, self.rest = rows, b""

    def more(self) -> bool:
        row = next(self.rows, None)
        self.rest += b"" if row is None else row + BLANK
        return row is not None

    def head(self) -> dict[str, str] | None:
        """The next record's fields, names in lower case."""
        self.rest = self.rest.lstrip(b"\r\n")
        while BLANK not in self.rest:
            if not self.more():
                return None
            self.rest = self.rest.lstrip(b"\r\n")
        head, _, self.rest = self.rest.partition(BLANK)
        fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in fields}

    def block(self, length: int, size: int) -> Iterator[bytes]:
        """The next ``length`` bytes in pieces of at most ``size``."""
        while length > 0:
            if not self.rest and not self.more():
                return
            piece = self.rest[:min(size, length)]
            self.rest = self.rest[len(piece):]
            length -= len(piece)
            yield piece


def chunks(rows: Iterator[bytes], size: int, payload: bool) -> Iterator[tuple]:
    """The rows of ``read_chunks`` for one stream of archives."""
    stream = _Stream(rows)
    held, sha, total, number, origin, claimed = None, hashlib.sha1(), 0, 0, None, None
    while (head := stream.head()) is not None:
        kind, length = head.get("warc-type", ""), int(head.get("content-length", 0))
        follows = kind == "continuation" and head.get("warc-segment-origin-id") == origin
        if not follows:
            if held:
                yield (*held, True, None, claimed in (None, held[-1]))
            held, sha, total, number = None, hashlib.sha1(), 0, 0
            origin = head.get("warc-record-id", "")
            claimed = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "revisit":
            for _ in stream.block(length, size):
                pass
            yield origin, kind, 0, None, int(head.get("warc-payload-length", 0)), claimed, True, head.get("warc-refers-to"), None
            continue
        skip = head.get("content-type", "").startswith("application/http") and not follows
        start = b""
        for piece in stream.block(length, size):
            if skip:
                start += piece
                if BLANK not in start:
                    continue
                piece, skip = start.partition(BLANK)[2], False
            sha.update(piece)
            total += len(piece)
            if held:
                yield (*held, False, None, None)
            held = (origin, "response" if follows else kind, number, piece if payload else None, total, base32(sha.digest()))
            number += 1
    if held:
        yield (*held, True, None, claimed in (None, held[-1]))


def read_chunks(spark: SparkSession, path: str, size: int = CHUNK_BYTES, payload: bool = True) -> DataFrame:
    """The records of the gzipped WARC files under ``path`` as rows of at most ``size`` payload bytes.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up to and with the row's chunk; on the
    row marked ``last`` they are the whole payload's, and ``intact`` says whether the digest is the one that the record
    names. A revisit is one row with the length and digest of the payload that ``refers_to`` has. Continuation records
    count as chunks of the record they follow. Without ``payload`` the bytes themselves are left out.
    """
    def rows(batches):
        kinds = (pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.bool_())
        names = [c.split()[0] for c in CHUNKS.split(", ")]
        found, held = [], 0

        def table():
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*found)) or [()] * 9, kinds)], names=names)

        for row in chunks((value.as_py() for batch in batches for value in batch.column(0)), size, payload):
            found.append(row)
            held += len(row[3] or b"") + 200
            if held > 4 * size:
                yield table()
                found, held = [], 0
        yield table()

    text = spark.read.option("lineSep", BLANK.decode()).text(path)
    return text.select(F.col("value").cast("binary").alias("value")).mapInArrow(rows, CHUNKS)
