"""Web pages in WARC files made of independent Zstandard frames, with a table for seeking.

Records are grouped into frames of about ``FRAME_BYTES``.  Each frame can be
decompressed alone, and a file ends with the table of frame sizes that the
seekable Zstandard format defines, in a frame that ordinary readers skip.  An
index row for each record says in which file and frame it lies, and where there.

Of pages with equal content, the one with the least id is stored; the others
become revisit records that refer to it.

Tasks write files under names that no other attempt uses.  Only files in the
index, which Spark commits, are ever read.  A null page has no content.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import read_table, scratch_dir, ship_package

FRAME_BYTES = 1 << 20

#: Bytes of records that one task reads, about.
READ_BYTES = 32 << 20

#: Shorter contents are always stored, as a reference would be as long.
LEAST_SHARED = 100

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "file string, frame long, frame_place long, frame_size long, record_place long, record_size long, page_id long"


def record_name(page_id: int) -> str:
    return f"urn:page:{page_id}"


def write_record(page_id: int, url: str | None, content: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response, or only its header if the content stands elsewhere."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(content)}\r\n\r\n".encode()
    block = http + content if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_name(page_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{record_name(refers_to)}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, length of the full content, and the content that the record holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, content = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return fields, length, content


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable last frame: compressed and full size of each frame, their number, and a mark."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    body = entries + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Compressed and full sizes of a file's frames, from its last bytes."""
    end = source.size()
    count, _, mark = struct.unpack("<IBI", source.read_at(9, end - 9))
    if mark != _SEEKABLE:
        raise ValueError("the file has no seek table")
    return list(struct.iter_unpack("<II", source.read_at(8 * count, end - 9 - 8 * count)))


def first_copies(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose content another page with a lower id has."""
    short = pages.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", "digest")
    first = short.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return short.join(first, "digest").where("page_id <> refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each row (``page_id``, ``url``, ``html``) into WARC files in ``folder``; returns the index."""
    spark = pages.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pa.fs.FileSystem.from_uri(folder)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        frames: list[tuple[int, int]] = []
        held: list[tuple[int, bytes]] = []
        place = size = 0

        def flush() -> pa.RecordBatch:
            nonlocal place, size
            data = compressor.compress(b"".join(record for _, record in held))
            out.write(data)
            rows, at = [], 0
            for page_id, record in held:
                rows.append((name, len(frames), place, len(data), at, len(record), page_id))
                at += len(record)
            frames.append((len(data), size))
            place, size = place + len(data), 0
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], [c.split()[0] for c in _INDEX.split(", ")])

        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    record = write_record(page_id, url, (html or "").encode(), digest, refers_to, date)
                    held.append((page_id, record))
                    size += len(record)
                    if size >= FRAME_BYTES:
                        yield flush()
            if held:
                yield flush()
            out.write(seek_table(frames))

    digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    pages = pages.select("page_id", "url", "html", digest.alias("digest"))
    rows = pages.join(first_copies(pages), ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")
    rows.mapInArrow(run, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the index, read by frame: page id, sizes, digest, type, reference and content.

    Stored content is checked against its digest.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, content binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{path}/{row['file']}") as source:
                    frame = zstandard.ZstdDecompressor().decompress(source.read_at(row["frame_size"], row["frame_place"]))
                rows = []
                for place, size in zip(row["places"], row["sizes"]):
                    fields, length, content = read_record(frame[place : place + size])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "response" and hashlib.sha256(content).hexdigest() != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']} doesn't match its digest")
                    number = lambda field: int(fields[field].strip("<>").rpartition(":")[2]) if field in fields else None
                    rows.append((number("WARC-Record-ID"), length, digest, fields["WARC-Type"], number("WARC-Refers-To"), content))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], [c.split()[0] for c in schema.split(", ")])

    # A frame holds about FRAME_BYTES, so its list of records is bounded too.
    frames = index.groupBy("file", "frame", "frame_place", "frame_size").agg(F.collect_list(F.struct("record_place", "record_size")).alias("records"))
    frames = frames.select("file", "frame_place", "frame_size", F.col("records.record_place").alias("places"), F.col("records.record_size").alias("sizes"))
    stored = index.agg(F.sum("record_size")).first()[0] or 0
    return frames.repartition(stored // READ_BYTES + 1, "file", "frame_place").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages into archives, reads them back and returns what each record says."""
    folder = scratch_dir(spark, "archives")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(index, folder).drop("content")
