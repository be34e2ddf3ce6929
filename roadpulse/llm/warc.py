"""Web archives in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each with whole WARC
records, and ends with the seek table of Zstandard's seekable format: a frame
that decoders skip, which lists every frame's compressed and plain size. An
index maps each record to its bundle, frame and offset within the frame, so one
record is read by decompressing one frame, and any Zstandard tool can still
unpack a bundle as one plain WARC file.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import new_run_dir, ship_package

SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1

INDEX = "bundle string, frame bigint, offset bigint, length bigint, record_id string"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, "
          "payload_bytes bigint, payload_digest string, payload binary")


class BundleWriter:
    """Writes records to a bundle, starting a new frame every ``frame_bytes``."""

    def __init__(self, sink, frame_bytes: int) -> None:
        import zstandard

        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.pending = bytearray()
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in that frame."""
        if len(self.pending) >= self.frame_bytes:
            self.end_frame()
        place = len(self.frames), len(self.pending)
        self.pending += record
        self.size += len(record)
        return place

    def end_frame(self) -> None:
        if self.pending:
            packed = self.compressor.compress(bytes(self.pending))
            self.frames.append((len(packed), len(self.pending)))
            self.sink.write(packed)
            self.pending = bytearray()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.sink.close()


class BundleReader:
    """Reads a bundle's frames by number through its seek table."""

    def __init__(self, source) -> None:
        import zstandard

        self.source = source
        self.decompressor = zstandard.ZstdDecompressor()
        end = source.seek(0, io.SEEK_END)
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError("the file has no seek table")
        source.seek(end - 9 - 8 * count)
        self.sizes = list(struct.iter_unpack("<II", source.read(8 * count)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, plain = self.sizes[number]
        self.source.seek(self.starts[number])
        return self.decompressor.decompress(self.source.read(packed), max_output_size=plain)


def format_record(record_id: str, url: str | None, date: str, digest: str, size: int,
                  refers_to: str | None, payload: bytes) -> bytes:
    """A response record, or a revisit without payload if it refers to another."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
            f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + "%0A".join("%0D".join(url.split("\r")).split("\n")))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Headers, HTTP headers and payload of each record in ``data``."""
    def fields(lines: bytes) -> dict[str, str]:
        return dict(x.split(": ", 1) for x in lines.decode("utf-8", "replace").split("\r\n")[1:])

    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = fields(data[at:body - 4])
        end = body + int(head["Content-Length"])
        split = data.index(b"\r\n\r\n", body) + 4
        yield head, fields(data[body:split - 4]), data[split:end]
        at = end + 4


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages with payload size, digest, and the page that holds an equal payload.

    Of equal payloads of at least ``least_bytes``, the smallest page id holds
    the payload; the others refer to it. A null html is an empty payload.
    """
    sized = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumns({"payload_bytes": F.octet_length("html").cast("bigint"),
                   "payload_digest": F.sha2(F.col("html").cast("binary"), 256)})
    large = F.col("payload_bytes") >= least_bytes
    first = sized.where(large).groupBy("payload_digest").agg(F.min("page_id").alias("first_id"),
                                                           F.count("*").alias("n"))
    return sized.join(first.where("n > 1").drop("n"), "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))).drop("first_id")


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  frame_bytes: int = 1 << 18, bundle_bytes: int = 64 << 20) -> DataFrame:
    """Archive pages in bundles under ``folder`` and return the record index.

    Each task writes files of its own name and lists them in the index only as
    it ends, so files of lost or repeated tasks are in no index. The index is
    stored beside the bundles. ``folder`` is on storage that all workers share.
    """
    spark = pages.sparkSession
    ship_package(spark)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, base = FileSystem.from_uri(folder)
        store.create_dir(f"{base}/bundles")
        writer, index = None, []

        def indexed() -> pa.RecordBatch:
            writer.close()
            columns = zip(*index) if index else [[]] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string(), *[pa.int64()] * 3, pa.string()])],
                names=["bundle", "frame", "offset", "length", "record_id"])

        for batch in batches:
            for page in batch.to_pylist():
                if writer is None:
                    name = f"bundles/{uuid.uuid4().hex}.warc.zst"
                    sink = store.open_output_stream(f"{base}/{name}", compression=None)
                    writer, index = BundleWriter(sink, frame_bytes), []
                refers_to = page["refers_to"]
                record_id = f"urn:page:{page['page_id']}"
                record = format_record(
                    record_id, page["url"], date, page["payload_digest"], page["payload_bytes"],
                    None if refers_to is None else f"urn:page:{refers_to}",
                    page["html"].encode("utf-8", "replace"))
                index.append((name, *writer.add(record), len(record), record_id))
                if writer.size >= bundle_bytes:
                    yield indexed()
                    writer = None
        if writer is not None:
            yield indexed()

    pages.select("page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to") \
        .mapInArrow(archive, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index lists, frame by frame.

    A revisit has no payload; its size and digest are those of the full payload.
    """
    spark = index.sparkSession
    ship_package(spark)

    def number(name: str | None) -> int | None:
        last = (name or "").strip("<>").rpartition(":")[2]
        return int(last) if last.lstrip("-").isdigit() else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, base = FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for name, frames in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{base}/{name}") as source:
                    bundle = BundleReader(source)
                    for frame in sorted(frames):
                        rows = [(number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"),
                                 head["WARC-Type"], number(head.get("WARC-Refers-To")),
                                 int(http["Content-Length"]),
                                 head["WARC-Payload-Digest"].removeprefix("sha256:"), payload)
                                for head, http, payload in parse_records(bundle.frame(frame))]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    bundles = index.groupBy("bundle").agg(F.collect_set("frame").alias("frames"))
    tasks = min(10_000, max(1, bundles.count()))
    return bundles.repartition(tasks).mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to bundles under ``folder`` and read them back."""
    return read_records(write_bundles(mark_revisits(pages), folder), folder)


def archive_in_run_folder(pages: DataFrame) -> DataFrame:
    """``archive_pages`` in a new folder under the session's shared work folder."""
    return archive_pages(pages, new_run_dir(pages.sparkSession, "warc"))
