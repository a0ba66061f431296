"""Web archives of pages in seekable Zstandard bundles.

A bundle is one file: WARC records grouped into independent Zstandard frames,
then a skippable frame that maps record identifiers to a frame and an offset in
its content, then the seek table of the Zstandard seekable format.  Any
Zstandard tool unpacks a bundle to a plain WARC file, and a single record needs
only its own frame.

Spark's text writer stores the bundles, so they can go to any file system that
Spark reaches, and tasks that are run again leave no half-written files.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarry.llm.words import slices
from quarry.session import cut_lineage

#: Content of a frame before and of a bundle after compression.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 16 << 20

#: Skippable frames for the record index and for the seek table, and the end of every seek table.
INDEX_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, b"\xb1\xea\x92\x8f"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = pa.schema(
    {
        **dict.fromkeys(("record_id", "page_id", "url", "record_type", "refers_to", "payload_digest"), pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_SAFE = "!#$&'()*+,/:;=?@[]~%"


def write_bundles(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Archives every page in a new ``folder``.

    Among pages with equal payloads, the one with the smallest id is stored as a
    response, and the others as revisits that refer to it.  A null page has an
    empty payload.  Repeated rows each get a record, under the same identifier.
    Pages without an id never stand for others.  Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    repeated = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(cut_lineage(repeated.select("digest", "first")), "digest", "left")
    rows = rows.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("first").cast("string"))
    bundles = rows.mapInArrow(_bundle(frame_bytes, bundle_bytes, datetime.now(UTC)), "bundle binary")
    # Each file ends with the separator of the writer, which completes the seek table.
    bundles.select(F.col("bundle").cast("string")).write.options(
        lineSep=END_MAGIC.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=1
    ).text(folder)


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder of bundles, with the payload of responses.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    where a revisit does not store it.  Damaged payloads raise an error.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read_files, from_arrow_schema(_RECORD))


def bundle_index(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, path, frame, offset`` of every record; see :func:`read_record`."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read_indexes, "record_id string, path string, frame int, offset int")


def read_record(file: BinaryIO, frame: int, offset: int) -> dict:
    """One record of an open bundle, of which only the seek table and one frame are read."""
    file.seek(-9, 2)
    n_frames = struct.unpack("<I", file.read(4))[0]
    file.seek(-9 - 8 * n_frames, 2)
    sizes = struct.unpack(f"<{2 * n_frames}I", file.read(8 * n_frames))[::2]
    file.seek(sum(sizes[:frame]))
    return _parse_record(zstandard.decompress(file.read(sizes[frame])), offset)[0]


def _identifier(page_id: str | None, url: str | None, digest: str) -> str:
    name = f"page {page_id}" if page_id is not None else f"{url} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_record(row: dict, date: str) -> tuple[str, bytes]:
    """The identifier and the bytes of one record."""
    payload, first = row["payload"], row["first"]
    revisit = first is not None and first != row["id"]
    record_id = _identifier(row["id"], row["url"], row["digest"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and quote(row["url"], _SAFE),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Page-ID": None if row["id"] is None else quote(row["id"]),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _identifier(first, None, "") if revisit else None,
        "Refers-To-Page-ID": quote(first) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return record_id, b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"])


def _parse_record(content: bytes, at: int) -> tuple[dict, int]:
    """The record that begins at ``at``, and where the next one begins."""
    body = content.index(b"\r\n\r\n", at) + 4
    fields = dict(line.split(": ", 1) for line in content[at : body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    start = content.index(b"\r\n\r\n", body) + 4
    http = dict(line.split(": ", 1) for line in content[body : start - 4].decode().split("\r\n")[1:])
    record = {
        "record_id": fields["WARC-Record-ID"],
        "page_id": unquote(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": unquote(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http["Content-Length"]),
        "payload": content[start:end] if fields["WARC-Type"] == "response" else None,
    }
    return record, end + 4


class _Bundle:
    """Frames of one file and what its index and seek table need."""

    def __init__(self, frame_bytes: int):
        self.frame_bytes, self.frames, self.sizes, self.index = frame_bytes, [], [], []
        self.records: list[bytes] = []
        self.waiting = self.packed = 0

    def add(self, record_id: str, record: bytes) -> None:
        self.index.append(f"{record_id} {len(self.frames)} {self.waiting}")
        self.records.append(record)
        self.waiting += len(record)
        if self.waiting >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        self.frames.append(zstandard.compress(b"".join(self.records), 3))
        self.sizes.append((len(self.frames[-1]), self.waiting))
        self.packed += len(self.frames[-1])
        self.records, self.waiting = [], 0

    def finish(self) -> bytes:
        """The file up to the last four bytes."""
        if self.records:
            self._end_frame()
        index = zstandard.compress("\n".join(self.index).encode(), 3)
        self.frames.append(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.sizes.append((len(self.frames[-1]), 0))
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        head = struct.pack("<II", TABLE_MAGIC, len(table) + 9)
        return b"".join([*self.frames, head, table, struct.pack("<IB", len(self.sizes), 0)])


def _bundle(
    frame_bytes: int, bundle_bytes: int, now: datetime
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    date = now.strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = lambda bundle: pa.record_batch({"bundle": pa.array([bundle.finish()], pa.binary())})
        bundle = _Bundle(frame_bytes)
        for batch in slices(batches, "payload"):
            for row in batch.to_pylist():
                bundle.add(*_format_record(row, date))
                if bundle.packed >= bundle_bytes:
                    yield made(bundle)
                    bundle = _Bundle(frame_bytes)
        if bundle.index:
            yield made(bundle)

    return run


def _frames(content: bytes) -> Iterator[bytes]:
    """The frames of a bundle, by its seek table; the last one holds the index."""
    if not content.endswith(END_MAGIC):
        raise ValueError("a bundle does not end with a seek table")
    n_frames = struct.unpack_from("<I", content, len(content) - 9)[0]
    sizes = struct.unpack_from(f"<{2 * n_frames}I", content, len(content) - 9 - 8 * n_frames)[::2]
    at = 0
    for size in sizes:
        yield content[at : at + size]
        at += size


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            *frames, _ = _frames(content.as_py())
            for frame in frames:
                records, at, frame = [], 0, zstandard.decompress(frame)
                while at < len(frame):
                    record, at = _parse_record(frame, at)
                    if record["payload"] is not None:
                        digest = base64.b32encode(hashlib.sha1(record["payload"]).digest()).decode()
                        if (digest, len(record["payload"])) != (record["payload_digest"], record["payload_bytes"]):
                            raise ValueError(f"record {record['record_id']} is damaged")
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, _RECORD)


def _read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            *_, index = _frames(content.as_py())
            entries = [line.split(" ") for line in zstandard.decompress(index[8:]).decode().split("\n")]
            yield pa.record_batch(
                {
                    "record_id": pa.array([e[0] for e in entries]),
                    "path": pa.array([path] * len(entries)),
                    "frame": pa.array([int(e[1]) for e in entries], pa.int32()),
                    "offset": pa.array([int(e[2]) for e in entries], pa.int32()),
                }
            )
