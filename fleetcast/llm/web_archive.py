"""Web archives (WARC) with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so that any record
can be read alone by its offset and length. A payload that occurs again is stored
once; later captures are revisit records that refer to it.

The index lists captures by URL key, with the host reversed so that a site's pages
stand together. Its sorted lines are stored in compressed blocks, and a sparse
directory keeps only the first key of each block. A lookup searches the parts'
first keys, then one part's directory, then one block, all by bisection, and reads
just that block and that record.

Files are written by tasks under fresh names in a shared folder, and only files of
successful tasks are ever referred to, so a lost or repeated task does no harm.
"""

from __future__ import annotations

import gzip
import json
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import durable
from fleetcast.sources.store import shared_root

#: Captures in one compressed block of the index.
LINES = 2000
#: Payloads shorter than this are stored each time.
LEAST_SHARED = 100
CAPTURE = "key string, page_id bigint, file string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host without ``www``, then path and query, all
    in lower case. A null URL has the empty key."""
    rest = (url or "").partition("#")[0].lower().split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    parts = host.partition(":")[0].removeprefix("www.").split(".")
    return ",".join(reversed(parts)) + ")" + slash + path if url else ""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, digest: str, size: int, payload: bytes, refers_to: int | None) -> bytes:
    name = lambda i: f"<urn:page:{i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields["WARC-Refers-To"] = name(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of one uncompressed record, HTTP's own prefixed ``http-``,
    and its payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    lines = lambda part: (line.partition(": ")[::2] for line in part.decode().split("\r\n")[1:])
    fields = dict(lines(head))
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields | {f"http-{k}": v for k, v in lines(http)}, payload


@dataclass(frozen=True)
class Archive:
    """A written archive: its captures by URL key, and the parts of their index as
    ``(first key, page id), file, offset and length of the part's directory``. There
    are as many parts as tasks that wrote the index."""

    captures: DataFrame
    parts: list[tuple]


def write_archive(pages: DataFrame, folder: str | None = None) -> Archive:
    """Write ``pages`` (``page_id, url, html``) into WARC files and index them.

    A null ``html`` is an empty payload. Of records with equal payloads of at least
    :data:`LEAST_SHARED` bytes, the least ``page_id`` holds the payload. Pages with a
    null id are written but never referred to; rows with equal ids are written each.
    ``folder`` must be shared by all nodes and defaults to the checkpoint folder.
    """
    folder = f"{folder or shared_root(pages.sparkSession)}/archive-{uuid4().hex}"
    files, inner = _open(folder)
    files.create_dir(inner)
    marked = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (
        marked.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    )
    rows = marked.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, offset = f"{folder}/{uuid4().hex}.warc.gz", 0
        store, place = _open(path)
        with store.open_output_stream(place, compression=None) as out:
            for batch in batches:
                found = []
                for page, url, payload, digest, refers in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                    payload, page, url = payload.as_py(), page.as_py(), url.as_py()
                    data = gzip.compress(_record(page, url, digest.as_py(), len(payload), payload, refers.as_py()), 4, mtime=0)
                    out.write(data)
                    found.append((url_key(url), page, path, offset, len(data)))
                    offset += len(data)
                names = ("key", "page_id", "file", "offset", "length")
                types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), types)], names)

    captures = durable(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, CAPTURE))
    return Archive(captures, _write_index(captures, folder))


def _order(key: str, page_id: int | None) -> tuple[str, int]:
    return key, -(1 << 63) if page_id is None else page_id


def _write_index(captures: DataFrame, folder: str) -> list[tuple]:
    """Sorted, compressed blocks of captures, one file and directory per task."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, offset, directory = f"{folder}/{uuid4().hex}.index", 0, []
        store, place = _open(path)
        with store.open_output_stream(place, compression=None) as out:
            waiting: list[list] = []

            def flush(lines: list[list]) -> None:
                nonlocal offset
                data = zlib.compress(json.dumps(lines).encode())
                out.write(data)
                directory.append([*_order(*lines[0][:2]), offset, len(data)])
                offset += len(data)

            for batch in batches:
                waiting += map(list, zip(*(c.to_pylist() for c in batch.columns)))
                while len(waiting) >= LINES:
                    flush(waiting[:LINES])
                    waiting = waiting[LINES:]
            if waiting:
                flush(waiting)
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
        if directory:
            yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "page_id": directory[0][1], "file": path, "offset": offset, "length": len(data)}])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return sorted(((r.key, r.page_id), r.file, r.offset, r.length) for r in ordered.mapInArrow(write, CAPTURE).collect())


@lru_cache(maxsize=4)
def _index_block(path: str, offset: int, length: int) -> list[list]:
    store, place = _open(path)
    with store.open_input_file(place) as file:
        return json.loads(zlib.decompress(file.read_at(length, offset)))


def find_capture(parts: list[tuple], key: str, page_id: int | None) -> list | None:
    """The capture of one page: ``key, page_id, file, offset, length``."""
    wanted = _order(key, page_id)
    part = bisect_right(parts, wanted, key=lambda p: p[0]) - 1
    if part < 0:
        return None
    _, path, offset, length = parts[part]
    directory = _index_block(path, offset, length)
    block = bisect_right(directory, wanted, key=lambda b: (b[0], b[1])) - 1
    lines = _index_block(path, *directory[block][2:])
    line = bisect_right(lines, wanted, key=lambda c: _order(*c[:2])) - 1
    return lines[line] if line >= 0 and _order(*lines[line][:2]) == wanted else None


def look_up(archive: Archive, wanted: DataFrame) -> DataFrame:
    """Captures of the pages in ``wanted`` (``page_id, url``), found by the index.
    Pages that the archive does not have are left out."""
    parts = wanted.sparkSession.sparkContext.broadcast(archive.parts)

    @F.arrow_udf("string")
    def keyed(urls: pa.Array) -> pa.Array:
        return pa.array([url_key(u) for u in urls.to_pylist()], pa.string())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (find_capture(parts.value, k, i) for k, i in zip(batch["key"].to_pylist(), batch["page_id"].to_pylist()))
            names = ("key", "page_id", "file", "offset", "length")
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, f)) for f in found if f],
                pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]),
            )

    # In key order, neighbours are found in the same block.
    keys = wanted.select(keyed("url").alias("key"), "page_id")
    return keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """``page_id, record_type, refers_to, digest, payload_bytes, payload`` of each
    capture, read by range. Both figures are of the full payload, which a revisit
    leaves to the record it refers to."""
    columns = "page_id bigint, record_type string, refers_to bigint, digest string, payload_bytes bigint, payload binary"
    number = lambda urn: None if urn in (None, "<urn:page:None>") else int(urn.removeprefix("<urn:page:").removesuffix(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            out = []
            for name, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if name != path:
                    store, place = _open(name)
                    path, file = name, store.open_input_file(place)
                fields, payload = parse_record(gzip.decompress(file.read_at(length, offset)))
                revisit = fields["WARC-Type"] == "revisit"
                out.append((
                    number(fields["WARC-Record-ID"]), fields["WARC-Type"], number(fields.get("WARC-Refers-To")),
                    fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["http-Content-Length"]), None if revisit else payload,
                ))
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
            values = zip(*out) if out else [[]] * len(types)
            names = ("page_id", "record_type", "refers_to", "digest", "payload_bytes", "payload")
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

    # Whole files in order would be one task each; ranges of offsets split them.
    return captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, columns)
