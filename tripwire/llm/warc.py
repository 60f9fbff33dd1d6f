"""Web archives packed in ZIP files, written and read by Spark.

A package holds stored (not deflated) members: ``archive/data.warc.gz``, whose
records are gzip members of their own, and ``indexes/index.cdx`` with the offset
and length of each record.  A reader finds the members through the ZIP
directory and reads single records by range, without unpacking anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import text as tx
from tripwire.session import new_work_dir

#: Bytes of payload in a package (a single larger page has a package of its own).
PACKAGE_BYTES = 8_000_000
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: The pages carry no time of capture.
DATE = "1970-01-01T00:00:00Z"

Read = Callable[[int, int], bytes]


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that names the page with the same payload."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict[str, object]:
    """Page, type, reference, digest and size of a record; those of a response are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, origin = fields["WARC-Type"], fields.get("WARC-Refers-To")
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
    return {
        "page_id": number(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
        "record_type": kind, "refers_to": number(origin) if origin else None,
    }


@dataclass
class Member:
    """Where a stored member of a ZIP file begins and how long it is."""

    start: int
    size: int


def zip_members(read: Read, size: int) -> dict[str, Member]:
    """Stored members of a ZIP file of ``size`` bytes, from its central directory.

    ``read(offset, length)`` returns a range of the file.  ZIP64 records take the
    place of fields that overflow.  Deflated members are left out: they can't be
    read by range."""
    tail_at = max(0, size - 65_557)  # the end record and its longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        length, start = struct.unpack_from("<QQ", read(struct.unpack_from("<Q", locator, 8)[0], 56), 40)
    directory, at, found = read(start, length), 0, {}
    while directory[at : at + 4] == b"PK\1\2":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, whole, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, held = struct.unpack_from("<HH", extra)
            if kind == 1:
                longs = iter(struct.unpack_from(f"<{held // 8}Q", extra, 4))
                whole, packed, offset = (next(longs) if x == 0xFFFFFFFF else x for x in (whole, packed, offset))
            extra = extra[4 + held :]
        if method == 0:
            own_name, own_extra = struct.unpack_from("<HH", read(offset, 30), 26)
            found[name] = Member(offset + 30 + own_name + own_extra, packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def read_records(read: Read, size: int) -> Iterator[bytes]:
    """Every record of a package, each read by its range from the index."""
    members = zip_members(read, size)
    index, archive = members[INDEX], members[ARCHIVE]
    for line in read(index.start, index.size).splitlines():
        _, offset, length = line.split()
        yield gzip.decompress(read(archive.start + int(offset), int(length)))


def _package(records: list[tuple[int, bytes]]) -> bytes:
    archive, index = io.BytesIO(), []
    for page_id, record in records:
        packed = gzip.compress(record, 1, mtime=0)
        index.append(f"{page_id} {archive.tell()} {len(packed)}\n")
        archive.write(packed)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as made:
        for name, data in ((ARCHIVE, archive.getvalue()), (INDEX, "".join(index).encode())):
            made.writestr(zipfile.ZipInfo(name), data)
        made.comment = b"\n"
    return out.getvalue()[:-1]  # Spark's text writer ends the row, and so the comment


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, held = [], 0
    for batch in tx.slices(batches, "html"):
        for row in batch.to_pylist():
            payload = (row["html"] or "").encode()
            if records and held + len(payload) > PACKAGE_BYTES:
                yield pa.record_batch([pa.array([_package(records)], pa.binary())], ["package"])
                records, held = [], 0
            records.append((row["page_id"], warc_record(row["page_id"], row["url"], payload, row["refers_to"])))
            held += len(payload)
    if records:
        yield pa.record_batch([pa.array([_package(records)], pa.binary())], ["package"])


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (unique page_id, url, html) as packages into a new ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    largest page_id is stored; the others become revisit records that refer to
    it.  A null html is an empty payload, a null url is left out; rows with a null
    page_id are not archived.  Files are
    written by Spark's text writer, one package each, so any file system that
    Spark reaches will do.
    """
    own = pages.where("page_id IS NOT NULL").select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit(""))
    keys = own.where(F.octet_length(payload) >= min_bytes).select("page_id", F.sha2(payload, 256).alias("sum"))
    newest = keys.groupBy("sum").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(newest, "sum").where("page_id != refers_to").select("page_id", "refers_to")
    packages = own.join(revisits, "page_id", "left").mapInArrow(_pack, "package binary")
    packages.select(F.col("package").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def open_ranges(path: str) -> Read:
    """Reads ranges of a file in a local folder, HDFS, S3 or Google storage, as Spark names it."""
    path = re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", path))
    system, name = FileSystem.from_uri(path)
    file = system.open_input_file(name)

    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    return read


def read_archives(spark: SparkSession, folder: str, open_file: Callable[[str], Read] = open_ranges) -> DataFrame:
    """What the records of all packages in ``folder`` say: page_id, payload_bytes,
    payload_digest (base32 SHA-1), record_type and refers_to.

    Spark lists the files; a task reads the directory, the index and then each record
    of its packages with ``open_file``, so it never holds more than one record."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                yield pa.RecordBatch.from_pylist([parse_record(x) for x in read_records(open_file(path), size)], schema=schema)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    return files.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and report the record that the archives hold for each."""
    folder = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
