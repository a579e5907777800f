"""Web pages in WARC records inside ZIP packages.

Each task writes one package: a stored member with the gzipped records and a stored
index of where each record lies. Packages are read without unpacking them: the
central directory (ZIP64 too) gives the place of the members, the index gives ranges
of records, and tasks read just their ranges.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.common import scratch_path, stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
RANGE_BYTES = 8 << 20
EPOCH = "1970-01-01T00:00:00Z"
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes long, payload binary")


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def warc_record(record_id: str | None, uri: str | None, payload: bytes, refers_to: str | None, date: str = EPOCH) -> bytes:
    """A response, or with ``refers_to`` a revisit that has only the headers."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:record:{'' if record_id is None else record_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {' '.join((uri or '').split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA`` for one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    size = int(_headers(http)["content-length"])
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    name = lambda key: warc[key][len("<urn:record:"):-1] or None if key in warc else None
    if warc["warc-type"] == "revisit":
        payload = None
    elif len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {warc['warc-record-id']}")
    return (name("warc-record-id"), warc["warc-type"], name("warc-refers-to"), warc["warc-target-uri"] or None,
            digest, size, payload)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _write(folder: str):
    def run(batches):
        # A repeated task writes another file; only files reported here are ever read.
        path, count, at, index = f"{folder}/{uuid.uuid4().hex}.zip", 0, 0, []
        storage, place = _storage(path)
        with storage.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for page, uri, payload, refers in zip(batch.column("id").to_pylist(), batch.column("uri").to_pylist(),
                                                          batch.column("payload"), batch.column("refers_to").to_pylist()):
                        record = _gzip(warc_record(page, uri, payload.as_py() or b"", refers))
                        member.write(record)
                        index.append(f"{at} {len(record)}\n")
                        at, count = at + len(record), count + 1
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])
    return run


def write_archives(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                   shared_from: int = 1000, folder: str | None = None) -> DataFrame:
    """Write a record for each row; return the ``path`` and ``records`` of every package.

    Of rows with equal payloads of ``shared_from`` bytes or more, that with the
    largest id is a response and the others revisit it. Rows that repeat the largest id
    are all responses, and so are rows without an id. A null payload is
    empty. Other columns of ``pages`` are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = (rows.where(F.octet_length("payload") >= shared_from).groupBy("digest")
                .agg(F.max("id").alias("last"), F.count("*").alias("copies")).where("copies > 1"))
    rows = rows.join(repeated.select("digest", "last"), "digest", "left").select(
        F.col("id").cast("string").alias("id"), "uri", "payload",
        F.when(F.col("id") != F.col("last"), F.col("last").cast("string")).alias("refers_to"))
    folder = folder or scratch_path(pages.sparkSession, "archives")
    storage, place = _storage(folder)
    storage.create_dir(place, recursive=True)
    return stored(rows.mapInArrow(_write(folder), "path string, records long"), "packages")


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of every stored member, from the central directory."""
    size = file.size()
    tail_at = max(0, size - 22 - 65_535 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if tail[end - 20:end - 16] == b"PK\x06\x07" and end >= 20:
        far = file.read_at(56, struct.unpack("<Q", tail[end - 12:end - 4])[0])
        count, length, start = struct.unpack("<QQQ", far[32:56])
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, plain, names, extras, notes = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name, extra = directory[at + 46:at + 46 + names].decode(), directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, in this order, for the fields that are all ones
                far = iter(struct.unpack(f"<{width // 8}Q", extra[4:4 + width // 8 * 8]))
                plain = next(far) if plain == 0xFFFFFFFF else plain
                packed = next(far) if packed == 0xFFFFFFFF else packed
                header = next(far) if header == 0xFFFFFFFF else header
            extra = extra[4 + width:]
        if method == zipfile.ZIP_STORED:
            skip = struct.unpack("<HH", file.read_at(4, header + 26))
            found[name] = header + 30 + sum(skip), packed
        at += 46 + names + extras + notes
    return found


def _ranges(batches):
    """Ranges of whole records, of about ``RANGE_BYTES`` each."""
    for batch in batches:
        rows = []
        for path in batch.column("path").to_pylist():
            storage, place = _storage(path)
            with storage.open_input_file(place) as file:
                members = stored_members(file)
                base, (at, size) = members[RECORDS][0], members[INDEX]
                lengths = [int(line.split()[1]) for line in file.read_at(size, at).splitlines()]
            start = length = 0
            for record in lengths:
                if length and length + record > RANGE_BYTES:
                    rows.append((path, base + start, length))
                    start, length = start + length, 0
                length += record
            if length:
                rows.append((path, base + start, length))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["path", "start", "length"])


def _records(data: bytes) -> Iterator[bytes]:
    while data:
        unpacker = zlib.decompressobj(31)
        yield unpacker.decompress(data)
        data = unpacker.unused_data


def _read(batches):
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    for batch in batches:
        for path, start, length in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "length"))):
            storage, place = _storage(path)
            with storage.open_input_file(place) as file:
                rows = [parse_record(r) for r in _records(file.read_at(length, start))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """The records of the packages whose ``path`` is given (see ``RECORD_SCHEMA``).

    ``payload_digest`` (hexadecimal SHA-1) and ``payload_bytes`` are those of the full
    payload for revisits too, whose ``payload`` is null. A damaged record raises an error.
    """
    ranges = stored(packages.select("path").mapInArrow(_ranges, "path string, start long, length long"), "ranges")
    # A task for each range: their rows are so small that Spark would merge them into one.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(_read, RECORD_SCHEMA)
