"""Web pages as WARC records inside ZIP packages, written and read in parallel.

A package is a ZIP file with two members: ``archive/data.warc.gz``, WARC records
compressed one by one and stored without further compression, and
``indexes/index.cdx``, a line with offset and length for each record.  The reader
finds the members through the ZIP directory (ZIP64 included) and then reads single
records by their byte range; nothing is unpacked to disk.

Files are reached through Arrow's file systems, so the folder may be local to all
machines, HDFS or an object store.  Each task writes files under names of its own
and reports them; files of failed or repeated attempts are in no report.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 1 << 28
DATE = "1970-01-01T00:00:00Z"
_URN = "urn:record:"

RECORD = "id string, url string, type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


# ------------------------------------------------------------------ WARC records


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(id_: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record.  A revisit has the HTTP header of the full answer but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_URN}{id_}>",
        f"WARC-Date: {DATE}",
        "WARC-Target-URI: " + " ".join(url.split()),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head += [f"WARC-Refers-To: <{_URN}{refers_to}>", f"WARC-Profile: {profile}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> dict:
    """A record as a row of ``RECORD``; a payload that does not match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    full = headers["warc-type"] == "response"
    if full and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {headers['warc-record-id']}")
    return {
        "id": headers["warc-record-id"].strip("<>").removeprefix(_URN),
        "url": headers["warc-target-uri"],
        "type": headers["warc-type"],
        "refers_to": None if full else headers["warc-refers-to"].strip("<>").removeprefix(_URN),
        "payload_digest": digest,
        "payload_bytes": len(payload) if full else int(_headers(http)["content-length"]),
        "payload": payload if full else None,
    }


# ------------------------------------------------------------------ ZIP packages


def write_package(file: io.IOBase, records: Iterable[bytes], full_at: int = PACKAGE_BYTES) -> int:
    """Write records into a new package until it has ``full_at`` bytes or they end; returns their number."""
    index, offset = [], 0
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED, allowZip64=True) as package:
        with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as member:
            for record in records:
                data = gzip.compress(record, 1, mtime=0)
                member.write(data)
                index.append(f"{offset} {len(data)}\n")
                offset += len(data)
                if offset >= full_at:
                    break
        package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
    return len(index)


@dataclass
class Member:
    name: str
    method: int
    size: int
    header: int


def zip_members(file, size: int) -> list[Member]:
    """The members of a ZIP file of ``size`` bytes, from its central directory."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)  # the end record has 22 bytes and a comment of at most 65,535
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        signature, _, far, _ = struct.unpack("<4sIQI", read(tail_at + end - 20, 20))
        if signature != b"PK\x06\x07":
            raise ValueError("no ZIP64 directory")
        count, length, start = struct.unpack_from("<QQQ", read(far, 56), 32)
    directory, at, members = read(start, length), 0, []
    for _ in range(count):
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_len, extra_len, comment_len = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only those of the three numbers that did not fit
                large = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(large) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + n :]
        members.append(Member(name, method, packed, header))
        at += 46 + name_len + extra_len + comment_len
    return members


def member_start(file, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed and can't be read in parts")
    file.seek(member.header)
    name_len, extra_len = struct.unpack_from("<HH", file.read(30), 26)
    return member.header + 30 + name_len + extra_len


def record_ranges(file, size: int) -> Iterator[tuple[int, int]]:
    """(offset, length) in the package of each record, by its index."""
    members = {m.name: m for m in zip_members(file, size)}
    data, index = member_start(file, members[DATA]), member_start(file, members[INDEX])
    file.seek(index)
    for line in file.read(members[INDEX].size).splitlines():
        offset, length = map(int, line.split())
        yield data + offset, length


# ------------------------------------------------------------------ Spark jobs


def _open(path: str, mode: str):
    system, place = pyarrow.fs.FileSystem.from_uri(path)
    return system.open_output_stream(place) if mode == "w" else system.open_input_file(place)


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write every page as a WARC record into packages under ``folder``; returns (path, records).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is written in full, and the others are revisits that refer to it.

    A NULL payload is written as an empty one, a NULL URL as an empty one.  A page
    without an id has an empty record id; it can be a revisit but is never referred to.
    Rows that share the smallest id are all written in full.  A task begins a new
    package whenever the last one has reached ``package_bytes``.
    """
    spark = pages.sparkSession
    system, place = pyarrow.fs.FileSystem.from_uri(folder)
    system.create_dir(place)
    rows = pages.select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.col(f"`{url_col}`").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= least_bytes
    shared = rows.where(large).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = shared.where((F.col("n") > 1) & F.col("first").isNotNull()).select("digest", "first")
    refers = F.when(F.col("id").eqNullSafe(F.col("first")), None).otherwise(F.col("first").cast("string"))
    rows = rows.join(shared, "digest", "left").select(F.col("id").cast("string").alias("id"), "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_record(r["id"] or "", r["url"], r["payload"].encode(), r["refers_to"])
            for batch in batches
            for start in range(0, batch.num_rows, 256)
            for r in batch.slice(start, 256).to_pylist()
        )
        for first in records:
            path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            with _open(path, "w") as file:
                # Unlike a generator around it, chain leaves ``records`` open for the next package.
                written = write_package(file, itertools.chain([first], records), package_bytes)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([written], pa.int64())})

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the packages in column ``path``, as rows of ``RECORD``.

    The records of all packages are dealt out evenly, so one large package is
    read by many tasks.  Revisits have no payload, but its length and digest.
    """

    def ranges(batch: pa.RecordBatch) -> Iterator[dict]:
        for path in batch["path"].to_pylist():
            with _open(path, "r") as file:
                offsets, lengths = zip(*record_ranges(file, file.size())) if file.size() else ((), ())
            yield {"path": [path] * len(offsets), "offset": offsets, "length": lengths}

    def records(batch: pa.RecordBatch) -> Iterator[dict]:
        path, file = None, None
        found = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if file:
                    file.close()
                path = row["path"]
                file = _open(path, "r")
            file.seek(row["offset"])
            found.append(parse_record(gzip.decompress(file.read(row["length"]))))
            if len(found) == 256:
                yield {name: [r[name] for r in found] for name in found[0]}
                found = []
        if file:
            file.close()
        if found:
            yield {name: [r[name] for r in found] for name in found[0]}

    places = map_batches(archives.select("path").distinct(), ranges, "path string, offset long, length long")
    places = places.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")
    return map_batches(places, records, RECORD)
