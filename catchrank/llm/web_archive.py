"""Write pages as compressed WARC files and read any such files in byte ranges.

Each record is a gzip member of its own.  A reading task gets a byte range and
looks for the bytes that begin a member.  They also occur by chance inside
compressed data, so a place counts only if it decompresses to a WARC header.
A task owns the records that begin in its range and reads the last one to its end.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrank.sources.files import cut_lineage

MAGIC = b"\x1f\x8b\x08"
#: Bytes read, unpacked and returned at a time.
STEP, SLICE, RETURNED = 1 << 20, 1 << 14, 4 << 20
#: Payloads of at least this many bytes are stored once.
LEAST_SHARED = 1000


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


_EMPTY_MEMBER = _member(b"")


def _record(date: str, page_id: int, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  captured_at: datetime | None = None) -> None:
    """Write one record for each page to new files in ``folder``.

    Of pages with the same payload of at least 1000 bytes, the one with the
    largest id holds it and the others refer to it.  Null pages are empty, null addresses are left out.
    All records are dated ``captured_at``, without it the time of writing.

    Spark's text writer stores the bytes, so files appear only when their task has succeeded.  It
    ends each row with a zero byte; that is the last byte of every gzip member under 16 MB, which is left
    to it.  A larger member is followed by an empty one, which ends in zero too.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"),
                         F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"))
    # Written first: Spark splits a very common payload only where the join reads its two sides directly.
    first = cut_lineage(pages.where(F.col("size") >= LEAST_SHARED).groupBy(F.col("digest").alias("of"))
             .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    records = pages.join(first, F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", "digest", "size", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), refers_to.alias("refers_to"))

    date = (captured_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = zip(*[column.to_pylist() for column in batch.slice(i, 500).columns])
                members = [_member(_record(date, *row)) for row in rows]
                members = [(m if not m[-1] else m + _EMPTY_MEMBER)[:-1] for m in members]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    (records.mapInArrow(run, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").text(folder))


class _Range:
    """Bytes of a file from any position, read a megabyte at a time."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
        self.file, self.at, self.data = store.open_input_file(name), 0, b""

    def load(self, at: int) -> int:
        """Have the bytes from ``at`` on in ``data``; where they begin there."""
        if not self.at <= at < self.at + len(self.data):
            self.file.seek(at)
            self.at, self.data = at, self.file.read(STEP)
        return at - self.at

    def find(self, at: int, end: int) -> int | None:
        """The next place from ``at`` and before ``end`` that looks like a member."""
        while at < end:
            start = self.load(at)
            if len(self.data) - start < len(MAGIC):
                self.data = b""
                start = self.load(at)
            if (found := self.data.find(MAGIC, start)) >= 0:
                return self.at + found if self.at + found < end else None
            if len(self.data) - start < len(MAGIC):
                return None
            at = self.at + len(self.data) - len(MAGIC) + 1
        return None

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The record at ``at`` and where it ends; None if no whole record begins there."""
        unpacker, out = zlib.decompressobj(31), bytearray()
        try:
            while not unpacker.eof:
                start = self.load(at)
                data = memoryview(self.data)[start:start + SLICE]
                if not data:
                    return None
                out += unpacker.decompress(data)
                at += len(data) - len(unpacker.unused_data)
                if len(out) >= 5 and not out.startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        return (bytes(out), at) if len(out) >= 5 else None


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_archive(spark: SparkSession, folder: str, range_bytes: int = 64 << 20) -> DataFrame:
    """Every record of the compressed WARC files in ``folder``.

    ``path`` and ``at`` (where it begins), ``record_id``, ``record_type``, ``refers_to``, ``url``, ``payload_digest`` and
    ``payload_size`` as the headers state them, and ``payload`` (null for a revisit).  Damaged members and other data are passed
    over; empty files and folders give no rows.  Files lie in a store that pyarrow can open: a shared folder, S3, GCS or HDFS.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("begin"), "length")
    ranges = ranges.select("path", "begin", F.least(F.col("begin") + range_bytes, "length").alias("end")).repartition(
        max(spark.sparkContext.defaultParallelism, ranges.count()), "path", "begin")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path, begin, end in zip(*[column.to_pylist() for column in batch.columns]):
                source, at = _Range(path), begin
                while (at := source.find(at, end)) is not None:
                    if (found := source.member(at)) is None:
                        at += 1
                        continue
                    record, after = found
                    head, _, body = record.partition(b"\r\n\r\n")
                    warc = _fields(head)
                    http, _, payload = body[:int(warc.get("content-length") or 0)].partition(b"\r\n\r\n")
                    size = _fields(http).get("content-length", "")
                    revisit = warc.get("warc-type") == "revisit"
                    rows.append([path, at, warc.get("warc-record-id"), warc.get("warc-type"), warc.get("warc-refers-to"), warc.get("warc-target-uri"),
                                 warc.get("warc-payload-digest"), int(size) if size.isdigit() else len(payload), None if revisit else payload])
                    at, held = after, held + len(record)
                    if held >= RETURNED:
                        yield _batch(rows)
                        rows, held = [], 0
        if rows:
            yield _batch(rows)

    return ranges.mapInArrow(run, "path string, at long, record_id string, record_type string, refers_to string, url string, "
                                  "payload_digest string, payload_size long, payload binary")


def _batch(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)], _NAMES)


_NAMES = ["path", "at", "record_id", "record_type", "refers_to", "url", "payload_digest", "payload_size", "payload"]
_TYPES = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
