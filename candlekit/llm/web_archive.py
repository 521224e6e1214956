"""Web archives: WARC records in ZIP packages, written and read by Spark.

A package is a ZIP file with two stored members: the records, each compressed
by itself, and an index with the place of each record. Packages are written by
Spark's text writer and read by byte range, so they can lie in any store that
both reach. A reader looks at the end of a package for its directory, finds the
members there, reads the index, and then fetches ranges of records from several
tasks; nothing is unpacked.

Packages of other tools are read too. Every stored member that ends in ``.warc`` or
``.warc.gz`` counts as records, and stored indexes of JSON lines (CDXJ) say where its
ranges may be cut. A member without such an index is read by one task, in a stream.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import urllib.parse
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Size at which a package is closed, and that of the ranges which tasks read.
PACKAGE_BYTES = 32 << 20
RANGE_BYTES = 4 << 20
#: Payloads from this size on are stored once; later copies refer to the first.
SHARED_BYTES = 100
WRITTEN = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint"
READ = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("record_id", pa.string()), ("refers_to_record", pa.string())]
)
TAIL = 22 + 65535 + 20


def warc_record(page: dict, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP headers of its page, which state
    the length of the payload, and not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["payload"]
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name(page['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        headers.append(f"WARC-Target-URI: {urllib.parse.quote(page['url'], safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: {name(page['refers_to'])}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def package(records: list[bytes], entries: list[dict]) -> bytes:
    """A ZIP package whose comment is one line feed, without that last byte."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        for name, data in ((RECORDS, b"".join(records)), (INDEX, "\n".join(map(json.dumps, entries)).encode())):
            archive.writestr(zipfile.ZipInfo(name), data)
        archive.comment = b"\n"
    return out.getvalue()[:-1]


def write_archive(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every row of ``pages`` to packages in a new folder.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest
    ``page_id`` is a response and the others revisit it; repeated rows of that
    page are all responses. Null html is an empty payload. An empty table gives
    a folder without packages.
    """
    html = F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_digest", F.sha2("payload", 256))
    shared = rows.where(F.col("payload_bytes") >= SHARED_BYTES).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    rows = rows.join(shared.where("copies > 1").drop("copies"), "payload_digest", "left")
    refers = F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()), F.col("first"))
    rows = rows.withColumn("refers_to", refers).withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, entries, size = [], [], 0
        full = lambda: pa.RecordBatch.from_arrays([pa.array([package(records, entries)], pa.binary())], ["package"])
        for batch in batches:
            for i in range(batch.num_rows):
                page = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                record = gzip.compress(warc_record(page, date), compresslevel=3, mtime=0)
                entries.append({"page_id": page["page_id"], "offset": size, "length": len(record)})
                records.append(record)
                size += len(record)
                if size >= PACKAGE_BYTES:
                    yield full()
                    records, entries, size = [], [], 0
        if records:
            yield full()

    columns = [x.split()[0] for x in WRITTEN.split(", ")]
    packed = rows.select(*columns).mapInArrow(packages, "package binary")
    # The writer ends each row with a line feed, which is the package's comment.
    packed.select(F.col("package").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(folder)


def open_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path as Spark states it, and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of the data of each stored member of a ZIP file, from
    its central directory, in either the plain or the ZIP64 form."""

    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - TAIL)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and (len(tail) < end + 22 or end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail)):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", read(at, 56), 32)
    directory, at, out = read(start, length), 0, {}
    for _ in range(count):
        method, packed, plain, n_name, n_extra, n_comment, place = struct.unpack_from("<10xH8xLLHHH8xL", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, own = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while own + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, own)
            if kind == 1:
                large = iter(struct.unpack_from(f"<{n // 8}Q", extra, own + 4))
                plain = next(large) if plain == 0xFFFFFFFF else plain
                packed = next(large) if packed == 0xFFFFFFFF else packed
                place = next(large) if place == 0xFFFFFFFF else place
            own += 4 + n
        if method == 0:
            n_name_here, n_extra_here = struct.unpack("<HH", read(place + 26, 4))
            out[name] = (place + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return out


class ByteRange(io.RawIOBase):
    """A range of an open file as a stream of its own."""

    def __init__(self, file, start: int, length: int):
        self.file, self.left = file, length
        file.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        data = self.file.read(min(len(target), self.left))
        if self.left and target and not data:
            raise EOFError("the archive ends before its last record")
        target[: len(data)] = data
        self.left -= len(data)
        return len(data)


def cuts(file, held: dict[str, tuple[int, int]], member: str) -> list[int]:
    """Where the ranges of a member may begin: the record offsets in the stored
    indexes that name it, or that name no file."""
    found = {0}
    for name, (start, length) in held.items():
        if not name.endswith((".jsonl", ".cdx", ".cdxj")) or not name.startswith("indexes/"):
            continue
        for line in io.BufferedReader(ByteRange(file, start, length)):
            entry = json.loads(line[line.index(b"{") :]) if b"{" in line else {}
            if "offset" in entry and entry.get("filename", member).split("/")[-1] == member.split("/")[-1]:
                found.add(int(entry["offset"]))
    return sorted(found)


def parse_records(stream) -> Iterator[dict]:
    """Fields of each WARC record of a stream. Payloads of HTTP records come without
    the HTTP headers. Digests are those of the payloads; a revisit has the stated one."""
    page = lambda x: int(x[10:-1]) if re.fullmatch(r"<urn:page:-?\d+>", x or "") else None
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should begin")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        http, payload = b"", stream.read(length)
        if len(payload) < length:
            raise EOFError("the archive ends within a record")
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        stated = re.search(rb"(?im)^content-length: *(\d+)", http)
        url, record, refers_to = fields.get("warc-target-uri"), fields["warc-record-id"], fields.get("warc-refers-to")
        yield {
            "page_id": page(record),
            "url": urllib.parse.unquote(url) if url and record.startswith("<urn:page:") else url,
            "record_type": fields["warc-type"],
            "refers_to": page(refers_to),
            "payload": None if revisit else payload,
            "payload_bytes": (int(stated[1]) if stated else None) if revisit else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None if revisit else hashlib.sha256(payload).hexdigest(),
            "record_id": record,
            "refers_to_record": refers_to,
        }


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the packages in a folder, of every type.

    ``page_id`` and ``refers_to`` are null for records that this library has not
    written; ``record_id`` and ``refers_to_record`` hold the identifiers as stated.
    The payload of a revisit is null; its length and digest are those stated for the
    full payload, null where there are none. Files that hold no package, and packages
    that end too early, make the read fail.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, size in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    held = members(file, size)
                    for member, (start, length) in held.items():
                        if not member.endswith((".warc", ".warc.gz")):
                            continue
                        low = 0
                        for high in [*cuts(file, held, member), length]:
                            if high - low >= RANGE_BYTES or high == length > low:
                                found.append({"path": path, "start": start + low, "bytes": high - low, "packed": member.endswith(".gz")})
                                low = high
            kind = pa.schema([("path", pa.string()), ("start", pa.int64()), ("bytes", pa.int64()), ("packed", pa.bool_())])
            yield pa.RecordBatch.from_pylist(found, kind)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                store, name = open_store(place["path"])
                with store.open_input_file(name) as file:
                    stream = io.BufferedReader(ByteRange(file, place["start"], place["bytes"]), 1 << 16)
                    rows, size = [], 0
                    for row in parse_records(gzip.GzipFile(fileobj=stream) if place["packed"] else stream):
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if size >= RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, READ)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, READ)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = files.mapInArrow(ranges, "path string, start bigint, bytes bigint, packed boolean")
    return places.repartition(parts, "path", "start").mapInArrow(records, from_arrow_schema(READ))
