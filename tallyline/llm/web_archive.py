"""Web archives packaged as ZIP files: WARC records in stored members, with an index beside them.

A package holds ``archive/data.warc.gz`` (each record compressed on its own) and
``indexes/index.cdxj`` (a line for each record with its place), both stored as they are. So
a reader that has parsed the package's directory can fetch any record by its range of bytes.
The directory parser follows ZIP64 fields, for packages above 4 GB or 65,535 members.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 16 << 20  # of records in a package, about
RANGE_BYTES = 4 << 20  # of records fetched at once, about
TASK_BYTES = 128 << 20  # of packages read by a task, at most about
SHORTEST = 100  # bytes of payloads that may be revisits
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
)

Read = Callable[[int, int], bytes]


class Member(NamedTuple):
    """A file in a package: where its entry starts, its bytes, and how they are compressed (0: stored)."""

    header: int
    size: int
    method: int


def members(read: Read, length: int) -> dict[str, Member]:
    """The central directory of a ZIP file of ``length`` bytes; ``read(start, size)`` fetches a range."""
    tail_at = max(0, length - 22 - 65535 - 20)
    tail = read(tail_at, length - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        record = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, size, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = read(start, size), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        text = directory[at + 46 : at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        fields = directory[at + 46 + name : at + 46 + name + extra]
        while len(fields) >= 4:
            tag, width = struct.unpack_from("<HH", fields)
            if tag == 1:  # 64-bit values, only of those that do not fit above
                wide = iter(struct.unpack_from(f"<{width // 8}Q", fields, 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            fields = fields[4 + width :]
        found[text] = Member(header, packed, method)
        at += 46 + name + extra + comment
    return found


def stored_at(read: Read, member: Member) -> int:
    """Where a stored member's bytes start."""
    if member.method:
        raise ValueError("a compressed member can't be read by ranges")
    name, extra = struct.unpack("<HH", read(member.header + 26, 4))
    return member.header + 30 + name + extra


def _record(page: dict, date: str) -> bytes:
    """A page as a WARC record: its response, or a revisit with the response's head only."""
    payload = page["payload"] or b""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = head if revisit else head + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        lines.append(f"WARC-Target-URI: {json.dumps(page['url'])[1:-1]}")
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{page['refers_to']}>")
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(record: bytes) -> dict:
    """The fields and the payload of one uncompressed WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    url = fields.get("WARC-Target-URI")

    def page(name: str) -> int | None:
        number = re.search(r"-?\d+", fields.get(name, ""))
        return number and int(number[0])

    return {
        "page_id": page("WARC-Record-ID"),
        "url": None if url is None else json.loads(f'"{url}"'),
        "record_type": fields["WARC-Type"],
        "payload": None if revisit else payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "refers_to": page("WARC-Refers-To"),
    }


def _package(records: list[tuple[int | None, bytes]]) -> bytes:
    """A ZIP file with the records and their index. Its comment is the line end that Spark writes after it."""
    index, at = [], 0
    for page, record in records:
        index.append(json.dumps({"page": page, "offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        for name, content in ((DATA, b"".join(r for _, r in records)), (INDEX, "\n".join(index).encode())):
            package.writestr(zipfile.ZipInfo(name), content)
        package.comment = b"\n"
    return out.getvalue()[:-1]


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as packages in ``folder``; other columns are not read.

    A null html is an empty payload. Of pages with equal payloads of at least 100 bytes, that with
    the smallest id holds the payload and the others refer to it. A page without an id holds its
    own. Rows that repeat both id and payload each get a record.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    })
    known = rows.where(F.col("payload_bytes") >= SHORTEST).select("page_id", "payload_digest")
    first = known.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"))
    revisits = known.join(first, "payload_digest").where("page_id <> refers_to").distinct()
    # Only ids and digests meet by digest, so a payload that very many pages share moves no text.
    typed = rows.join(revisits, ["page_id", "payload_digest"], "left")
    typed = typed.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                page = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                records.append((page["page_id"], _record(page, date)))
                size += len(records[-1][1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"package": [_package(records)]})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"package": [_package(records)]})

    packages = typed.mapInArrow(task, "package binary").select(F.col("package").cast("string"))
    # The text writer puts a row's bytes into a file as they are; with one row for each file, that is a package.
    packages.write.option("maxRecordsPerFile", 1).text(folder)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    # Spark's names for S3 addresses differ from Arrow's.
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path)))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the packages in ``folder``, which all executors must reach.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload`` (null for revisits), and the full
    payload's ``payload_bytes`` and ``payload_digest``, and ``refers_to``. Packages are never
    unpacked: their directories and indexes are read first, then ranges of records, which
    spread over all tasks however large a package is.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist(), strict=True):
                system, name = _opened(path)
                with system.open_input_file(name) as file:

                    def read(start: int, size: int) -> bytes:
                        return file.read_at(size, start)

                    found = members(read, length)
                    start = stored_at(read, found[DATA])
                    lines = read(stored_at(read, found[INDEX]), found[INDEX].size).splitlines()
                starts: list[int] = []
                sizes: list[list[int]] = []
                for line in map(json.loads, lines):
                    if not sizes or sum(sizes[-1]) + line["length"] > RANGE_BYTES:
                        starts.append(start + line["offset"])
                        sizes.append([])
                    sizes[-1].append(line["length"])
                yield pa.RecordBatch.from_pydict({"path": [path] * len(starts), "start": starts, "sizes": sizes})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, name = _opened(path)
                with system.open_input_file(name) as file:
                    content, at, records = file.read_at(sum(sizes), start), 0, []
                for size in sizes:
                    records.append(parse_record(zlib.decompress(content[at : at + size], 31)))
                    at += size
                yield pa.RecordBatch.from_pylist(records, pa.schema(_ARROW))

    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    ranges = files.mapInArrow(locate, "path string, start long, sizes array<long>")
    # Ranges are small rows that stand for many bytes, so Spark can't tell how many tasks they need.
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return ranges.repartition(tasks, "path", "start").mapInArrow(fetch, _SCHEMA)


_ARROW = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload", pa.binary()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
]
