"""Write pages as WARC archives with an index of byte ranges, and read chosen records back.

Every record is a gzip member of its own, so any record can be read alone. The
index has a row for each record; readers sort the wanted ranges by archive and
offset and fetch neighbouring ones in one read. Archives lie in a folder that
all executors share. A task that is run again writes a new archive, and the index
names only those of tasks that ended, so leftovers are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges closer than this are fetched in one read of at most the second size.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: An archive is closed when it has grown to this size.
ARCHIVE_BYTES = 256 << 20
#: Archive bytes that one task reads, and the most tasks of a read.
TASK_BYTES, MOST_TASKS = 8 << 20, 20_000

_INDEX = "page_id long, url string, archive string, offset long, length long, digest string, record_type string, refers_to long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, or null for that page itself.

    Null payloads are empty; payloads below ``least_bytes`` never refer to another.
    """
    body = F.coalesce(payload, F.lit(""))
    keyed = pages.withColumn("_key", F.sha2(body, 256))
    first = keyed.where(F.octet_length(body) >= least_bytes).groupBy("_key").agg(F.min("page_id").alias("_first"))
    refers = F.when(F.col("_first") != F.col("page_id"), F.col("_first"))
    return keyed.join(first, "_key", "left").withColumn("refers_to", refers).drop("_key", "_first")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"  # no two records share one
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or name)
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write page_id, url, html and refers_to as records; return the index, as lazily written rows.

    All records are dated ``captured``, a time with its zone, or else the time of this call.
    Store the result before reading from it: each evaluation writes archives anew.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        system.create_dir(root)
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    payload = (html or "").encode()
                    digest = _sha1(payload)
                    member = gzip.compress(_record(page_id, url, payload, digest, refers_to, date), 4, mtime=0)
                    out.write(member)
                    kind = "response" if refers_to is None else "revisit"
                    rows.append((page_id, url, name, offset, len(member), digest, kind, refers_to))
                    offset += len(member)
                yield _batch(rows, _INDEX)
        finally:
            if out:
                out.close()

    return pages.select(F.col("page_id").cast("long"), "url", "html", "refers_to").mapInArrow(write, _INDEX)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, types, strict=True)], names=list(names))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all of it or any selection) names, parsed; revisits have no payload.

    A page without page_id is read back without one. The number of tasks follows the bytes
    to read, so the lengths in ``index`` are summed when this is called.
    """

    def fetch(ranges: list[tuple]) -> Iterator[bytes]:
        system, root = _open(folder)
        i = 0
        while i < len(ranges):
            archive, first, length = ranges[i]
            j, end = i + 1, first + length
            while j < len(ranges) and ranges[j][0] == archive and ranges[j][1] - end <= GAP_BYTES and ranges[j][1] + ranges[j][2] - first <= READ_BYTES:
                end = ranges[j][1] + ranges[j][2]
                j += 1
            with system.open_input_file(f"{root}/{archive}") as f:
                data = f.read_at(end - first, first)
            for _, offset, n in ranges[i:j]:
                yield data[offset - first : offset - first + n]
            i = j

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, rows, size = list(zip(*(c.to_pylist() for c in batch.columns), strict=True)), [], 0
            for member in fetch(ranges):
                rows.append(_parsed(gzip.decompress(member)))
                size += len(rows[-1][-1] or b"")
                if size >= READ_BYTES:
                    yield _batch(rows, _RECORD)
                    rows, size = [], 0
            yield _batch(rows, _RECORD)

    n_bytes = index.agg(F.sum("length")).first()[0] or 0
    tasks = min(MOST_TASKS, 1 + n_bytes // TASK_BYTES)
    by_range = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return by_range.sortWithinPartitions("archive", "offset").mapInArrow(read, _RECORD)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(field["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", field.get(name, ""))) else None
    refers_to = number("WARC-Refers-To")
    if refers_to is None:
        n_bytes, digest = len(payload), _sha1(payload)
    else:  # both are those of the payload that it refers to
        n_bytes, digest = int(http.rsplit(b": ", 1)[1]), field["WARC-Payload-Digest"].removeprefix("sha1:")
    return (
        number("WARC-Record-ID"), field["WARC-Target-URI"], field["WARC-Type"], refers_to, n_bytes, digest,
        payload if refers_to is None else None,
    )
