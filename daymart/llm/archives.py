"""Web archives packaged as ZIP files: written by Spark tasks, read record by record in place."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.sinks.staging import materialize, new_run_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Compressed bytes of neighbouring records that one read fetches.
READ_BYTES = 4 << 20
_WARC = (".warc.gz", ".warc")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, uri string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that all executors share, and the path inside it."""
    local = re.match(r"(?:file:/*)?(/?.*)", path) if path.startswith(("/", "file:")) else None
    return (fs.LocalFileSystem(), "/" + local[1].lstrip("/")) if local else fs.FileSystem.from_uri(path)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        head |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write a WARC record for each page, one ZIP archive for each task, into ``folder``.

    ``pages`` has ``record_id``, ``uri`` and ``html`` (null: empty); rows without an id are
    left out. Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is stored and the others become revisit records that refer to it. The ids may
    be numbers or text. Returns a row per archive with its ``path``. Files that a lost task
    left behind are in no row.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.where("record_id is not null").withColumn("html", F.coalesce("html", F.lit("")))
    pages = pages.select("record_id", "uri", "html", F.struct(F.unhex(F.sha1("html")).alias("sha1"), F.octet_length("html").alias("size")).alias("digest"))
    stored = pages.where(F.col("digest.size") >= least_bytes).groupBy("digest").agg(F.max("record_id").alias("stored"))
    linked = pages.join(stored, "digest", "left").select(
        F.col("record_id").cast("string"),
        F.coalesce("uri", F.concat(F.lit("urn:page:"), F.col("record_id").cast("string"))).alias("uri"),
        "html",
        F.when(F.col("stored") != F.col("record_id"), F.col("stored").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i) for i in range(4)), strict=True))
        first = next(rows, None)
        if first is None:
            return
        system, root = open_folder(folder)
        system.create_dir(root)
        name = f"{uuid.uuid4().hex}.wacz"
        index, at = [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                while first is not None:
                    record_id, uri, html, refers_to = (x.as_py() for x in first)
                    kind = "revisit" if refers_to else "response"
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    packed = packer.compress(_record(kind, f"urn:page:{record_id}", uri, date, html.encode(), refers_to and f"urn:page:{refers_to}"))
                    packed += packer.flush()
                    data.write(packed)
                    index.append(json.dumps({"url": uri, "offset": at, "length": len(packed)}))
                    at += len(packed)
                    first = next(rows, None)
            archive.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return materialize(linked.mapInArrow(write, "path string, records long"))


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: first byte and size by name, from its
    central directory, whose place and large sizes may be in ZIP64 records. Compressed
    members can't be read in place: WARC files among them are an error, others are left out."""
    size = file.size()
    tail = file.read_at(min(size, 65_557), max(0, size - 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    length, begin = struct.unpack("<II", tail[end + 12 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        far = struct.unpack("<Q", tail[end - 12 : end - 4])[0]
        length, begin = struct.unpack("<QQ", file.read_at(56, far)[40:56])
    directory, at, found = file.read_at(length, begin), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, full, name_n, extra_n, note_n, offset = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra, k = directory[at + 46 + name_n : at + 46 + name_n + extra_n], 0
        while k + 4 <= len(extra):
            tag, n = struct.unpack("<HH", extra[k : k + 4])
            if tag == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[k + 4 : k + 4 + n // 8 * 8]))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            k += 4 + n
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, offset + 26))
            found[name] = (offset + 30 + own_name + own_extra, packed)
        elif name.endswith(_WARC):
            raise ValueError(f"{name} is compressed inside its ZIP file and can't be read in place")
        at += 46 + name_n + extra_n + note_n
    return found


def ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Byte ranges that hold whole records: neighbours up to `READ_BYTES` together where the
    archive has an index, each WARC member as one range where it has none."""
    found = members(file)
    for name, (begin, size) in found.items():
        if not name.endswith(_WARC) or not size:
            continue
        if name != DATA or INDEX not in found:
            yield begin, begin + size
            continue
        at, n = found[INDEX]
        low = high = None
        for line in file.read_at(n, at).splitlines():
            entry = json.loads(line)
            if low is not None and entry["offset"] + entry["length"] - low > READ_BYTES:
                yield begin + low, begin + high
                low = None
            low = entry["offset"] if low is None else low
            high = entry["offset"] + entry["length"]
        if low is not None:
            yield begin + low, begin + high


def _parts(file: pa.NativeFile, begin: int, end: int) -> Iterator[bytes]:
    """The gzip members between two bytes, unpacked, or all of it where it isn't packed."""
    if file.read_at(5, begin) == b"WARC/":
        yield file.read_at(end - begin, begin)
        return
    at, ahead = begin, b""
    while at < end or ahead:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not ahead:
                ahead = file.read_at(min(READ_BYTES, end - at), at)
                at += len(ahead)
                if not ahead:
                    raise ValueError("a record ends before its gzip member does")
            parts.append(unpack.decompress(ahead))
            ahead = unpack.unused_data
        yield b"".join(parts)


def records(file: pa.NativeFile, begin: int, end: int) -> Iterator[dict]:
    """The response and revisit records between two bytes, mostly each a gzip member of its own.
    Without a stated SHA-1, a response gets that of its payload and a revisit has none."""
    for part in _parts(file, begin, end):
        at = 0
        while (stop := part.find(b"\r\n\r\n", at)) >= 0:
            lines = part[at:stop].decode().split("\r\n")[1:]
            fields = {name: value.strip() for name, _, value in (line.partition(":") for line in lines)}
            block = part[stop + 4 : stop + 4 + int(fields["Content-Length"])]
            at = stop + 4 + len(block) + 4
            if fields["WARC-Type"] not in ("response", "revisit"):
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            algorithm, _, digest = fields.get("WARC-Payload-Digest", "").rpartition(":")
            digest = digest if algorithm == "sha1" else None
            stated = re.search(rb"(?im)^content-length: *(\d+)", http)
            revisit = fields["WARC-Type"] == "revisit"
            if not revisit:
                own = base32_sha1(payload)
                if digest not in (None, own):
                    raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't have its digest")
                digest = own
            yield {
                "record_id": fields["WARC-Record-ID"].strip("<>"),
                "uri": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
                "payload_digest": digest,
                "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
                "payload": None if revisit else payload,
            }


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the WARC records in ZIP archives without extracting them.

    ``paths`` has the archives' ``path``. Their directories and indexes give ranges of whole
    records, which tasks then read wherever they run. Payloads are checked against their
    digests; a mismatch fails the job. Returns the columns in `RECORDS`; the payload is null
    for revisits, and for all records without ``payloads``.
    """

    def locate(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = open_folder(path)
                with system.open_input_file(name) as file:
                    found = list(ranges(file))
                yield pa.RecordBatch.from_pydict({"path": [path] * len(found), "low": [a for a, _ in found], "high": [b for _, b in found]}, pa.schema([("path", pa.string()), ("low", pa.int64()), ("high", pa.int64())]))

    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split() for x in RECORDS.split(", "))])

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, name = open_folder(row["path"])
                with system.open_input_file(name) as file:
                    rows, held = [], 0
                    for record in records(file, row["low"], row["high"]):
                        record["payload"] = record["payload"] if payloads else None
                        rows.append(record)
                        held += len(record["payload"] or b"")
                        if held > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    located = paths.select("path").mapInArrow(locate, "path string, low long, high long")
    spread = located.repartition(max(located.sparkSession.sparkContext.defaultParallelism, 2) * 2)
    return spread.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as web archives and report what the archives hold of each."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), "html")
    found = read_archives(write_archives(pages, new_run_folder(spark, "archives")), payloads=False)
    number = lambda c: F.replace(c, F.lit("urn:page:"), F.lit("")).cast("long")
    return found.select(number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", number(F.col("refers_to")).alias("refers_to"))
