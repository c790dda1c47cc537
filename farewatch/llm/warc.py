"""Web archives (WARC 1.1) in seekable Zstandard bundles.

Records are grouped into frames that are compressed each on its own. A bundle ends
with the seek table of the Zstandard seekable format, and an index maps each record
to its bundle, frame and place in the frame, so that one record can be read without
its neighbours. Pages with equal payloads are stored once; the others become revisit
records.

Bundles are named for the attempt that wrote them, and the index is committed by
Spark, so a repeated task leaves at most an unused file behind.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.storage import tasks_for
from farewatch.session import scratch_path

FRAME_BYTES = 1 << 19
BUNDLE_BYTES = 1 << 30
INDEX = "page_id long, bundle string, frame long, start long, length long"
RECORD = "page_id long, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to long"
# Numbers of the seekable format: a skippable frame holds the table, and its last four bytes mark it.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool, date: str) -> bytes:
    """One record; a revisit of page ``first`` has the digest and length of its payload, but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"" if revisit else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": str(len(payload)),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _name(first) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple:
    """The columns of ``RECORD``; the payload of a revisit is null. A payload that fails its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id, kind, url = _page_id(fields["WARC-Record-ID"]), fields["WARC-Type"], fields.get("WARC-Target-URI")
    if kind == "revisit":
        return page_id, kind, url, None, int(fields["WARC-Payload-Length"]), digest, _page_id(fields["WARC-Refers-To"])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of page {page_id} does not match its digest")
    return page_id, kind, url, payload, len(payload), digest, None


class BundleWriter:
    """Writes records to bundles in ``folder`` and tells where each one went."""

    def __init__(self, folder: str, label: str):
        from pyarrow.fs import FileSystem
        from zstandard import ZstdCompressor

        self.files, self.folder = FileSystem.from_uri(folder)
        self.label, self.compress = label, ZstdCompressor(level=3).compress
        self.out, self.name, self.bundles = None, "", 0
        self.frame, self.places = bytearray(), []

    def add(self, page_id: int | None, record: bytes) -> Iterator[tuple]:
        self.places.append((page_id, len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        if not self.places:
            return
        if self.out is None:
            self.name, self.table, self.size = f"{self.label}-{self.bundles}.warc.zst", [], 0
            self.out = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
            self.bundles += 1
        packed = self.compress(bytes(self.frame))
        self.out.write(packed)
        yield from ((page_id, self.name, len(self.table), start, length) for page_id, start, length in self.places)
        self.table.append((len(packed), len(self.frame)))
        self.size += len(packed)
        self.frame, self.places = bytearray(), []
        if self.size >= BUNDLE_BYTES:
            self.end_bundle()

    def end_bundle(self) -> None:
        if self.out is None:
            return
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.table)
        footer = table + struct.pack("<IBI", len(self.table), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(footer)) + footer)
        self.out.close()
        self.out = None


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        size = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, whole in sizes:
            self.frames.append((at, packed, whole))
            at += packed

    def frame(self, number: int) -> bytes:
        from zstandard import ZstdDecompressor

        at, packed, whole = self.frames[number]
        return ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=whole)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    arrays = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def first_holders(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``_page, _digest, _first`` of the pages whose payload a page with a smaller id holds too; no payload is shuffled."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha1("html").alias("digest"))
    groups = digests.groupBy("digest").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("n"))
    return (
        digests.join(groups.where("n > 1").drop("n"), "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("_first")))
        .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "_first")
        .distinct()
    )


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder``, which all executors must reach, and return the index.

    Of pages whose payloads (the html in UTF-8; null is empty) are equal and have
    ``min_bytes`` or more, that with the smallest ``page_id`` is stored as
    response, the others as revisits of it. A row repeated with the same id is
    archived again alike; a page without an id gives way to one with an id.
    ``date`` is the time stamp of the records. Other columns are ignored.
    """
    whole = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.sha1("html") == F.col("_digest"))
    marked = whole.join(first_holders(whole, min_bytes), same, "left").select(
        "page_id", "url", "html", "_first", F.col("_digest").isNotNull().alias("revisit")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(folder, f"pages-{uuid.uuid4().hex}")
        for batch in batches:
            rows: list[tuple] = []
            for row in zip(*batch.columns):
                page_id, url, html, first, revisit = (v.as_py() for v in row)
                record = write_record(page_id, url, html.encode("utf-8", "replace"), first, revisit, date)
                rows += writer.add(page_id, record)
            yield _batch(rows, INDEX)
        yield _batch(list(writer.end_frame()), INDEX)
        writer.end_bundle()

    index = f"{folder.rstrip('/')}/index"
    marked.mapInArrow(write, INDEX).write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all of it, or some rows) names, read from the bundles in ``folder`` frame by frame."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, reader, number, frame = None, None, None, b""
        for batch in batches:
            rows, held = [], 0
            for name, wanted, start, length in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if name != bundle:
                    bundle, reader, number = name, BundleReader(folder, name), None
                if wanted != number:
                    number, frame = wanted, reader.frame(wanted)
                rows.append(read_record(frame[start : start + length]))
                held += length
                if held >= 16 * FRAME_BYTES:
                    yield _batch(rows, RECORD)
                    rows, held = [], 0
            yield _batch(rows, RECORD)

    size = index.agg(F.sum("length")).first()[0] or 0
    by_frame = index.repartition(tasks_for(index.sparkSession, size), "bundle", "frame").sortWithinPartitions("bundle", "frame", "start")
    return by_frame.select("page_id", "bundle", "frame", "start", "length").mapInArrow(read, RECORD)


def archive_folder(spark) -> str:
    """A new folder for archives in the scratch space that all executors share, as a URI."""
    path = scratch_path(spark, "archives")
    folder = path if "://" in path or path.startswith("file:") else f"file://{path}"
    return folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder
