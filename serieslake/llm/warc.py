"""WARC archives: writing pages as records and reading archives in parallel.

Every record is a gzip member of its own.  Archives can be split anywhere: a
task looks for the gzip magic in its byte range, takes a place for a record's
start only if a WARC header decodes there, and reads each record that starts
in its range to the end, even beyond the range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.sources.tables import local_path

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
RECORDS = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
NAMES = [column.split()[0] for column in RECORDS.split(", ")]
#: Bytes read at a time.
CHUNK = 1 << 20
#: Byte ranges are read by at most so many tasks, some of them by the same one.
MOST_TASKS = 20_000
#: Bytes that tell whether a gzip member is a record.
HEAD = 1 << 10


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    local = local_path(path)
    return (fs.LocalFileSystem(), local) if local is not None else fs.FileSystem.from_uri(path)


def encode_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit without it.

    A revisit keeps the HTTP header, whose Content-Length tells the payload's size.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url or ""),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(VERSION + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes pages (``record_id, url, payload, refers_to``) as archives, one or more a task.

    Returns a row for each file: ``file`` and ``records``.  The files appear
    when the result is evaluated, each whole or not at all, and only files in
    that result belong to the archive: a repeated task writes new ones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = filesystem(folder)
        store.create_dir(base, recursive=True)
        name, count, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                out.write(encode_record(row["record_id"], row["url"], row["payload"], row["refers_to"]))
                count += 1
        if out:
            out.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], ["file", "records"])

    return pages.select("record_id", "url", "payload", "refers_to").mapInArrow(write, "file string, records bigint")


def decode_record(raw: bytes) -> tuple | None:
    """The fields of ``RECORDS`` of an unpacked record; None if it isn't a response or revisit."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    revisit = fields["warc-type"] == "revisit"
    return (
        fields.get("warc-record-id", "").strip("<>"),
        fields["warc-type"],
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to", "").strip("<>") or None,
        fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
        int(length[1]) if revisit and length else len(payload),
        None if revisit else payload,
    )


def starts_record(head: bytes) -> bool:
    """Whether a gzip member that unpacks to a WARC header begins here."""
    try:
        return zlib.decompressobj(31).decompress(head, len(VERSION)).startswith(b"WARC/")
    except zlib.error:
        return False


def read_range(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records that start in a byte range of an archive."""
    source.seek(start)
    at, held = start, b""  # bytes read ahead, and where they begin
    while at < end:
        found = held.find(MAGIC)
        if found < 0 or len(held) - found < HEAD:
            kept = held[found if found >= 0 else -2 :]
            more = source.read(CHUNK)
            at, held = at + len(held) - len(kept), kept + more
            if more:
                continue
            if found < 0:
                return
            found = 0
        at, held = at + found, held[found:]
        if at >= end:
            return
        if not starts_record(held[:HEAD]):
            at, held = at + 1, held[1:]
            continue
        unpacker, parts = zlib.decompressobj(31), []
        while held and not unpacker.eof:
            at += len(held)
            parts.append(unpacker.decompress(held))
            held = unpacker.unused_data if unpacker.eof else source.read(CHUNK)
        if not unpacker.eof:
            raise EOFError(f"the archive ends inside a record, at byte {at}")
        at -= len(held)
        yield b"".join(parts)


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Reads the response and revisit records of archives (column ``file``).

    Each file is cut into byte ranges that tasks scan on their own.  Returns
    the columns of ``RECORDS``: a revisit has its response's id in
    ``refers_to``, the size and digest of the full payload, and a null payload.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("file").to_pylist()
            sizes = [store.get_file_info(path).size for store, path in map(filesystem, names)]
            yield pa.record_batch([batch.column("file"), pa.array(sizes, pa.int64())], ["file", "size"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = filesystem(row["file"])
                rows, held = [], 0
                with store.open_input_file(path) as source:
                    for raw in read_range(source, row["start"], row["start"] + split_bytes):
                        if record := decode_record(raw):
                            rows.append(record)
                            held += len(raw)
                        if held > 8 * CHUNK:
                            yield _batch(rows)
                            rows, held = [], 0
                yield _batch(rows)

    sizes = files.select("file").mapInArrow(measure, "file string, size bigint")
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("bigint"))
    ranges = sizes.select("file", F.explode(starts).alias("start"))
    # a stated number, as Spark would merge rows as small as these into one task
    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS)), "file", "start").mapInArrow(scan, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], NAMES)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archives pages, storing equal payloads of at least ``least_bytes`` once.

    The payload is the page's html in UTF-8, empty if null.  Of pages with equal
    payloads the one with the smallest ``page_id`` is the response and the
    others revisit it.  A null ``page_id`` sorts first; rows that repeat a
    ``page_id`` and its payload are all responses; other columns are not read.
    Returns the written files (see ``write_archives``).
    """
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(pages["page_id"].cast("bigint"), pages["url"], F.encode(html, "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copied = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("sha1")
        .agg(F.min(F.struct("page_id")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    # written first, so that the join below can split a payload with very many copies
    copied.write.parquet(f"{folder}-copied")
    copied = pages.sparkSession.read.parquet(f"{folder}-copied")
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    records = rows.join(copied, "sha1", "left").select(
        _record_id(F.col("page_id")).alias("record_id"),
        "url",
        "payload",
        F.when(revisits, _record_id(F.col("first.page_id"))).alias("refers_to"),
    )
    return write_archives(records, folder)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def page_id(record_id: Column) -> Column:
    """The page of a record that ``archive_pages`` wrote."""
    return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")
