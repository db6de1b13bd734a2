"""Write web pages as WARC records in seekable Zstandard bundles and read them back.

Records are grouped into frames that decompress on their own. A footer after
the last frame lists all frame sizes, in the public seekable format, so a reader
finds any frame without the ones before it. The index maps every record to its
bundle, its frame and its place in the decompressed frame.

Every task writes the bundle of its own rows, under a name that only it uses and
in an order fixed by the data, and publishes it by a rename; a repeated task
puts the same bytes in the same place.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.llm.tables import join_summary, read, scratch_path

FRAME_BYTES = 1 << 20
FOOTER_FRAME, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
#: Payloads at least this long are stored once; equal ones become revisits.
LEAST_SHARED_BYTES = 0
INDEX_SCHEMA = "page_id long, bundle string, frame long, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "bundle string, frame long, offset long"
)


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit that names the page whose payload it shares."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(f"%{ord(c):02X}" if ord(c) < 33 else c for c in url or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Appends records to frames and frames to a file, then the footer."""

    def __init__(self, sink):
        import zstandard

        self.sink, self.pack = sink, zstandard.ZstdCompressor(level=3).compress
        self.frame, self.frame_size, self.sizes = [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame the record lies in and its offset there."""
        if self.frame_size and self.frame_size + len(record) > FRAME_BYTES:
            self.end_frame()
        self.frame.append(record)
        self.frame_size += len(record)
        return len(self.sizes), self.frame_size - len(record)

    def end_frame(self) -> None:
        if self.frame:
            packed = self.pack(b"".join(self.frame))
            self.sink.write(packed)
            self.sizes.append((len(packed), self.frame_size))
            self.frame, self.frame_size = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, FOOTER_MAGIC)
        self.sink.write(struct.pack("<II", FOOTER_FRAME, len(table)) + table)


class BundleReader:
    """Random access to the frames of an open bundle."""

    def __init__(self, source):
        import zstandard

        self.source, self.unpack = source, zstandard.ZstdDecompressor().decompress
        size = source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != FOOTER_MAGIC:
            raise ValueError("not a seekable bundle")
        source.seek(size - 9 - 8 * count)
        table = source.read(8 * count)
        self.places, at = [], 0
        for packed, whole in struct.iter_unpack("<II", table):
            self.places.append((at, packed, whole))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, whole = self.places[number]
        self.source.seek(at)
        return self.unpack(self.source.read(packed), max_output_size=max(whole, 1))


def parse_record(frame: bytes, offset: int) -> tuple[dict[str, str], bytes, int, int]:
    """Headers, payload, full payload length and end of the record at ``offset`` of a frame."""
    body = frame.index(b"\r\n\r\n", offset) + 4
    headers = dict(line.split(": ", 1) for line in frame[offset : body - 4].decode().split("\r\n")[1:])
    end = body + int(headers["Content-Length"])
    payload = frame.index(b"\r\n\r\n", body) + 4
    length = int(frame[body:payload].rpartition(b"Content-Length: ")[2])
    return headers, frame[payload:end], length, end + 4


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` as a record under ``folder`` and return the stored index.

    Needs page_id, url and html; other columns are ignored. A null html is an
    empty payload. Among equal payloads of at least ``LEAST_SHARED_BYTES``, the
    page with the largest page_id keeps the payload and the others revisit it.
    Rows with a null page_id, and repeated rows of the kept page, keep theirs.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    small = rows.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    first = small.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to")
    revisits = small.join(first, "digest").filter("page_id < refers_to").groupBy("page_id", "digest").agg(F.max("refers_to").alias("refers_to"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, index = TaskContext.get(), []
        files, root = _filesystem(folder)
        name = f"pages-{task.partitionId():06d}.warc.zst"
        attempt = f"{root}/.{name}-{task.taskAttemptId()}"
        writer = None
        for frame in frames:
            if writer is None and len(frame):
                files.create_dir(root, recursive=True)
                sink = files.open_output_stream(attempt)
                writer = BundleWriter(sink)
            for page_id, url, payload, digest, refers_to in frame.itertuples(index=False):
                page_id, refers_to = (None if pd.isna(n) else int(n) for n in (page_id, refers_to))
                record = warc_record(page_id, url, payload, base64.b32encode(digest).decode(), refers_to, date)
                index.append((page_id, f"{folder}/{name}", *writer.add(record), len(record)))
        if writer is not None:
            writer.close()
            sink.close()
            files.move(attempt, f"{root}/{name}")
            table = pd.DataFrame(index, columns=["page_id", "bundle", "frame", "offset", "length"])
            yield table.astype({"page_id": "Int64"})

    ready = join_summary(rows, revisits, ["page_id", "digest"]).select("page_id", "url", "payload", "digest", "refers_to")
    index = ready.sortWithinPartitions("page_id", "digest", "url").mapInPandas(write, INDEX_SCHEMA)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names, with the digest of the payload as read.

    A revisit has the length and the digest of the payload that it refers to.
    """

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] else None
        for bundle in (b for frame in frames for b in frame["bundle"]):
            files, path = _filesystem(bundle)
            with files.open_input_file(path) as source:
                reader = BundleReader(source)
                for n in range(len(reader.places)):
                    frame, at, found = reader.frame(n), 0, []
                    while at < len(frame):
                        start, (headers, payload, length, at) = at, parse_record(frame, at)
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Type"] == "response":
                            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        found.append((
                            number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                            number(headers.get("WARC-Refers-To")), length, digest, bundle, n, start,
                        ))
                    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
                    yield pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    # paths are tiny rows, which would all go to one task if their number of partitions were left open
    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInPandas(records, RECORD_SCHEMA)


def read_page(bundle: str, frame: int, offset: int) -> bytes:
    """The payload of one record, reading only the footer and the record's frame."""
    files, path = _filesystem(bundle)
    with files.open_input_file(path) as source:
        return parse_record(BundleReader(source).frame(frame), offset)[1]


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in new bundles below the shared folder and list the records read back."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    records = read_bundles(write_bundles(pages, scratch_path(spark, "warc")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "bundle", "frame", "offset")
