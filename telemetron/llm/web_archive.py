"""Web archives as seekable Zstandard bundles of WARC records.

Every task writes bundles of its own.  Records are grouped into frames that
decompress independently, and a bundle ends with a seek table (a skippable
frame) of frame sizes.  The index table maps each record to its bundle, its frame
and its place in the frame, so a reader fetches single records or whole frames.
Of larger equal payloads one is stored; the other records revisit it.

Bundles are named by task attempt, and only the index, which Spark commits, says
which of them count.  The file left by a lost attempt is never read.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.rows import small, with_place
from telemetron.session import work_dir
from telemetron.sources.tables import read_table

#: Bytes of records in a frame before compression, and of a bundle after it.
FRAME_BYTES, BUNDLE_BYTES = 1_000_000, 1_000_000_000
#: Bytes of records that one task reads back, and that it hands to Spark at once.
READ_BYTES, BATCH_BYTES = 64_000_000, 8_000_000
#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: Numbers of the seekable format: skippable frame, end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "id {id}, bundle string, frame long, offset long, length long"
RECORD = "id {id}, record_type string, refers_to {id}, url string, payload_digest string, payload_bytes long, payload binary"


def warc_record(record_id: str, url: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response record, or without its payload a revisit record of ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%''')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    urn = re.compile(r"<urn:page:(.*)>", re.S)
    refers_to = fields.get("WARC-Refers-To")
    return {"id": urn.fullmatch(fields["WARC-Record-ID"])[1], "record_type": fields["WARC-Type"],
            "refers_to": refers_to and urn.fullmatch(refers_to)[1], "url": fields.get("WARC-Target-URI"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": payload if refers_to is None else None}


class BundleWriter:
    """Writes frames to one bundle and ends it with the seek table."""

    def __init__(self, path: str):
        import zstandard

        self.files, self.path = fs.FileSystem.from_uri(path)
        self.out, self.compress = self.files.open_output_stream(self.path, compression=None), zstandard.ZstdCompressor(level=3).compress
        self.frames: list[tuple[int, int]] = []
        self.written = 0

    def add(self, records: bytes) -> None:
        frame = self.compress(records)
        self.out.write(frame)
        self.frames.append((len(frame), len(records)))
        self.written += len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        self.files, self.path = fs.FileSystem.from_uri(path)
        self.file = self.files.open_input_file(self.path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.sizes = list(struct.iter_unpack("<II", table))
        self.starts = [0]
        for compressed, _ in self.sizes:
            self.starts.append(self.starts[-1] + compressed)

    def frame(self, number: int) -> bytes:
        import zstandard

        compressed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(compressed, self.starts[number]), max_output_size=size)


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row of (id, url, html) below ``folder`` and returns the index table.

    Null html is an empty payload.  Of equal payloads of 1000 bytes or more, the
    row with the greatest id is stored and the others revisit it; of rows with
    that same id the one with the greatest place is stored.  A null id is written as an empty
    name and is the smallest.  ``date`` is the capture date of the records.
    Other columns are not read.
    """
    spark, kind = pages.sparkSession, pages.schema[id_column].dataType.simpleString()
    rows = with_place(pages.select(F.col(id_column).alias("id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")))
    rows = rows.withColumn("digest", F.sha1("payload"))
    rows.where(F.octet_length("payload") >= REVISIT_BYTES).select(
        "id", "place", "digest", F.octet_length("payload").alias("size"), F.xxhash64("payload").alias("check")).write.parquet(f"{folder}/digests")
    digests, same = spark.read.parquet(f"{folder}/digests"), ["digest", "size", "check"]  # SHA-1 alone can be made to collide
    stored = digests.groupBy(*same).agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("n")).where("n > 1")
    digests.join(stored, same).where("place != keep.place").select(
        "place", F.coalesce(F.col("keep.id").cast("string"), F.lit("")).alias("refers_to")).write.parquet(f"{folder}/revisits")
    schema = INDEX.format(id=kind)
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1] + "/bundles", recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, name, waiting, size = None, "", [], 0

        def flushed():
            bundle.add(b"".join(record for _, record in waiting))
            offsets = [0]
            for _, record in waiting:
                offsets.append(offsets[-1] + len(record))
            n = len(waiting)
            return pa.RecordBatch.from_arrays(
                [pa.array([x.as_py() for x, _ in waiting], waiting[0][0].type), pa.array([name] * n), pa.array([len(bundle.frames) - 1] * n),
                 pa.array(offsets[:-1]), pa.array([len(record) for _, record in waiting])],
                names=["id", "bundle", "frame", "offset", "length"])
        for batch in batches:
            for row_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                if bundle is None:
                    name = f"{folder}/bundles/{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(name)
                text_id = "" if row_id.as_py() is None else str(row_id)
                record = warc_record(text_id, url.as_py(), date, payload.as_py(), digest.as_py(), refers_to.as_py())
                waiting.append((row_id, record))
                size += len(record)
                if size >= FRAME_BYTES:
                    yield flushed()
                    waiting, size = [], 0
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if waiting:
            yield flushed()
        if bundle is not None:
            bundle.close()
    rows.join(small(spark.read.parquet(f"{folder}/revisits")), "place", "left").select(
        "id", "url", "payload", "digest", "refers_to").mapInArrow(run, schema).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archive(index: DataFrame) -> DataFrame:
    """The records that rows of an index name; each frame is fetched and decompressed once."""
    kind = index.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = path = number = None
        names = ["record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload"]
        types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            share = np.cumsum(batch.column("length").to_numpy()) // BATCH_BYTES
            starts = np.flatnonzero(np.diff(share, prepend=-1))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)], strict=True):
                part, found = batch.slice(start, end - start), []
                for row in part.select(["bundle", "frame", "offset", "length"]).to_pylist():
                    if row["bundle"] != path:
                        path, number = row["bundle"], None
                        bundle = BundleReader(path)
                    if row["frame"] != number:
                        number = row["frame"]
                        data = bundle.frame(number)
                    found.append(parse_record(data[row["offset"]:row["offset"] + row["length"]]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array([r[n] for r in found], t) for n, t in zip(names, types, strict=True)]], names=["id", *names])
    # The index is small; the tasks follow the bytes that it leads to.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES
    frames = index.repartition(max(tasks, index.sparkSession.sparkContext.defaultParallelism), "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    read = frames.mapInArrow(run, RECORD.format(id=kind).replace(f"refers_to {kind}", "refers_to string"))
    return read.withColumn("refers_to", F.when(F.col("refers_to") != "", F.col("refers_to")).cast(kind))


def run_archive_pages(spark, tables_dir: str) -> DataFrame:
    """Archives the whole pages table and describes the records as read back."""
    index = write_archive(read_table(spark, tables_dir, "pages"), work_dir(spark, "web-archive"))
    stored = F.col("payload").isNotNull()
    return read_archive(index).select(
        F.col("id").alias("page_id"), F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
