"""Web archives as seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent frames, each holding a few
WARC records, and ends with the seek table of the seekable Zstandard format: a
skippable frame listing every frame's packed and unpacked size. An index maps
each record to its bundle, frame and offset inside the frame, so one record
can be read without unpacking the rest. Ordinary Zstandard tools read the
files too.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.batches import slices, utf8
from learnmart.llm.components import keep

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
INDEX = "key {kind}, bundle string, frame int, start bigint, length bigint"


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC payload digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(key: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` of the record ``refers_to``.

    A revisit keeps the HTTP header, which has the payload's length, and leaves the payload out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key}>", "WARC-Date": date,
        "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``start``."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"no WARC record at {start}")
    head = dict(line.split(": ", 1) for line in lines[1:])
    stop = end + 4 + int(head["Content-Length"])
    return head, data[end + 4:stop], stop + 4


class BundleWriter:
    """Writes records into frames of about ``frame_bytes`` and ends with the seek table."""

    def __init__(self, sink, frame_bytes: int = 1 << 20, level: int = 3):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int]] = []
        self.waiting, self.size, self.written = [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Returns the record's frame and its offset there."""
        if self.size and self.size + len(record) > self.frame_bytes:
            self.flush()
        at = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return at

    def flush(self) -> None:
        if self.size:
            packed = self.packer.compress(b"".join(self.waiting))
            self.sink.write(packed)
            self.frames.append((len(packed), self.size))
            self.written += len(packed)
            self.waiting, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.sink.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - 8 * count)
        table = source.read(8 * count)
        self.frames, at = [], 0
        for k in range(count):
            packed, plain = struct.unpack_from("<II", table, 8 * k)
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, plain = self.frames[k]
        self.source.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=plain)


def read_record(bundle: str, frame: int, start: int) -> tuple[dict[str, str], bytes]:
    """Headers and block of one indexed record; only its frame is unpacked."""
    files, path = fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as source:
        return parse_record(BundleReader(source).frame(frame), start)[:2]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z", bundle_bytes: int = 64 << 20) -> DataFrame:
    """Write one record per row into bundles under ``folder`` and return their index.

    ``folder`` is a URI that all executors reach. Of rows with equal payloads
    the one with the largest key is the response and smaller ones revisit it;
    rows that repeat the largest key are responses too. Null payloads are
    empty, null URLs are written as empty, and null keys are less than all others.
    The index has the columns ``key, bundle, frame, start, length``. A task
    that is run again writes files with new names, so the index never mixes
    two attempts.
    """
    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        utf8(payload).alias("payload")).withColumn("sha", F.unhex(F.sha1("payload")))
    repeated = (rows.groupBy("sha").agg(F.max("key").alias("last"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select("sha", "last"))
    rows = rows.join(repeated, "sha", "left").select(
        F.col("key"), F.col("key").cast("string").alias("name"), "url", "payload",
        F.when(~F.col("key").eqNullSafe(F.col("last")), F.col("last").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        writer, bundle = None, ""
        for batch in slices(batches, "payload"):
            found: list[tuple] = []
            for name, link, body, refers in zip(*(batch.column(c).to_pylist() for c in (
                    "name", "url", "payload", "refers_to")), strict=True):
                if writer is None:
                    bundle = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(files.open_output_stream(f"{root}/{bundle}", compression=None))
                record = warc_record(str(name), link, body, refers, date)
                found.append((f"{folder}/{bundle}", *writer.add(record), len(record)))
                if writer.written >= bundle_bytes:
                    writer.close()
                    writer = None
            columns = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True))],
                ["key", "bundle", "frame", "start", "length"])
        if writer is not None:
            writer.close()

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    return keep(rows.mapInArrow(write, INDEX.format(kind=kind)))


def read_archives(index: DataFrame) -> DataFrame:
    """Read every indexed record back: ``key, record_type, payload, payload_bytes, payload_digest, refers_to``.

    Work is dealt out by frame. ``payload`` is null for a revisit; its length
    and digest are those of the full payload. A response is checked against
    its digest, and a damaged one raises an error.
    """
    kind = index.schema["key"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, frame, keys, starts in zip(*(batch.column(c).to_pylist() for c in (
                    "bundle", "frame", "keys", "starts")), strict=True):
                files, path = fs.FileSystem.from_uri(bundle)
                with files.open_input_file(path) as source:
                    data = BundleReader(source).frame(frame)
                rows = []
                for key, start in zip(keys, starts, strict=True):
                    head, block, _ = parse_record(data, start)
                    http, _, body = block.partition(b"\r\n\r\n")
                    size = int(http.rsplit(b"Content-Length: ", 1)[1])
                    seal, refers = head["WARC-Payload-Digest"].removeprefix("sha1:"), head.get("WARC-Refers-To")
                    if refers is None and (len(body) != size or digest(body) != seal):
                        raise ValueError(f"{bundle}: the record of {key} is damaged")
                    rows.append((key, head["WARC-Type"], body if refers is None else None, size, seal,
                                 refers and refers[len("<urn:page:"):-1]))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.schema.field("keys").type.value_type), *(
                        pa.array(c, t) for c, t in zip(columns[1:], (
                            pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()), strict=True))],
                    ["key", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"])

    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("start", "key")).alias("rows")).select(
        "bundle", "frame", F.col("rows.key").alias("keys"), F.col("rows.start").alias("starts"))
    out = frames.mapInArrow(read, f"key {kind}, record_type string, payload binary, payload_bytes bigint, "
                                  "payload_digest string, refers_to string")
    return out.withColumn("refers_to", F.col("refers_to").cast(kind))
