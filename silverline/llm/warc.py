"""WARC archives in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding a group of whole WARC
records, and a closing seek table (a skippable frame, as in the Zstandard seekable format).
The table places every frame; an index row places a record inside its frame. One record is
read by decompressing one frame, and any Zstandard tool can still unpack the whole file.
"""

from __future__ import annotations

import datetime as dt
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha1
from urllib.parse import urlsplit

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import materialise, shuffle_partitions

FRAME_BYTES = 1 << 20    # records are grouped into frames of about this size, unpacked
BUNDLE_BYTES = 64 << 20  # and frames into bundles of about this size, packed
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_WRITTEN = ("record_id string, page_id long, bundle string, frame long, frame_offset long, "
            "record_bytes long")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI that Spark also understands (``s3a`` is ``s3``)."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), urlsplit(uri).path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def record(record_id: str, date: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: the payload as a response, or a revisit that refers to an equal one."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {''.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a frame's content."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        at = start + int(headers["Content-Length"])
        yield headers, data[start:at]
        at += 4


@dataclass
class BundleWriter:
    """Writes one bundle frame by frame and keeps its seek table."""

    stream: pa.NativeFile
    frames: list[tuple[int, int]] = field(default_factory=list)
    packed: int = 0
    held: bytearray = field(default_factory=bytearray)

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; the frame it is in and its offset there."""
        if self.held and len(self.held) + len(data) > FRAME_BYTES:
            self.end_frame()
        place = len(self.frames), len(self.held)
        self.held += data
        return place

    def end_frame(self) -> None:
        if self.held:
            frame = zstandard.ZstdCompressor(write_checksum=True).compress(bytes(self.held))
            self.stream.write(frame)
            self.frames.append((len(frame), len(self.held)))
            self.packed += len(frame)
            self.held = bytearray()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


def read_frames(store: fs.FileSystem, path: str, only: int | None = None) -> Iterator[bytes]:
    """Content of a bundle's frames, found by its seek table; ``only`` that one if given."""
    with store.open_input_file(path) as stream:
        size = stream.size()
        count, _, magic = struct.unpack("<IBI", stream.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = stream.read_at(8 * count, size - 9 - 8 * count)
        at = 0
        for number, (packed, unpacked) in enumerate(struct.iter_unpack("<II", table)):
            if only in (None, number):
                yield zstandard.ZstdDecompressor().decompress(stream.read_at(packed, at), unpacked)
            at += packed


def record_uri(page_id: int | None) -> str:
    """A page's record id, the same on every run; a page without id gets a new one."""
    return uuid.uuid4().urn if page_id is None else f"urn:x-page:{page_id}"


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page's HTML as a record of the archive in ``folder``; the record index.

    Of pages with equal HTML, that with the largest ``page_id`` is a response and the others
    revisit it (several rows with that same id are all responses). Null HTML is an empty
    payload and a null URL an empty one; extra columns are ignored. All records are dated with
    the time of this call. ``folder`` must be new and reachable from every executor. The
    index is written there too and names the bundles that count: a bundle left by a lost
    task is in no index row and is never read.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.unhex(F.sha1(html)).alias("digest"))
    # Only payloads that repeat need an owner. Written, their table is small enough to be sent
    # to the pages, or the join can split a payload that very many pages share.
    owners = materialise(rows.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("copies"))
                         .where("copies > 1").select("digest", "owner"), "payload-owners")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        bundle, name = None, ""
        for batch in batches:
            placed = []
            for page in batch.to_pylist():
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                own, owner = page["page_id"], page["owner"]
                record_id = record_uri(own)
                revisits = owner is not None and own != owner
                data = record(record_id, date, page["url"] or "", page["payload"],
                              record_uri(owner) if revisits else None)
                placed.append((record_id, own, name, *bundle.add(data), len(data)))
                if bundle.packed >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            columns = zip(*placed, strict=True) if placed else [[]] * 6
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)],
                names=["record_id", "page_id", "bundle", "frame", "frame_offset", "record_bytes"])
        if bundle is not None:
            bundle.close()

    index = f"{folder}/index.parquet"
    rows.join(owners, "digest", "left").mapInArrow(write, _WRITTEN).write.parquet(index)
    return pages.sparkSession.read.schema(_WRITTEN).parquet(index)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its headers and, for responses, the payload."""
    bundles = spark.read.schema(_WRITTEN).parquet(f"{folder}/index.parquet").select("bundle").distinct() \
        .repartition(shuffle_partitions(spark), "bundle")
    schema = ("record_id string, url string, record_type string, refers_to_record string, "
              "payload_digest string, payload_bytes long, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                for content in read_frames(store, f"{root}/{name}"):
                    found = [(_bare(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                              headers["WARC-Type"], _bare(headers.get("WARC-Refers-To")),
                              headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                              int(headers["X-Payload-Length"]),
                              block if headers["WARC-Type"] == "response" else None)
                             for headers, block in parse_records(content)]
                    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind) for values, kind in
                         zip(zip(*found, strict=True), types, strict=True)],
                        names=[part.split()[0] for part in schema.split(", ")])

    return bundles.mapInArrow(read, schema)


def _bare(record_id: str | None) -> str | None:
    return record_id and record_id.strip("<>")


def read_record(folder: str, place: dict) -> tuple[dict[str, str], bytes]:
    """One record by its index row, decompressing only its frame."""
    store, root = open_store(folder)
    content = next(read_frames(store, f"{root}/{place['bundle']}", place["frame"]))
    start = place["frame_offset"]
    return next(parse_records(content[start:start + place["record_bytes"]]))


def page_id(record_id: str) -> Column:
    """The page id in a column of record ids; null for pages that had none."""
    return F.regexp_extract(record_id, r"^urn:x-page:(-?\d+)$", 1).try_cast("long")
