"""Web archives (WARC): writing, normalising and reading.

Some tools compress a whole archive as one gzip stream, so that no record can
be read without all before it.  ``normalise`` inflates such a stream once,
writes every record as a gzip member of its own, and puts an index of offsets
beside the file.  ``read_archives`` then reads records by that index.

Files are opened through pyarrow's file systems, so folders may be URIs of
shared storage.  A task names its files at random and reports them in its
result; a task that runs again leaves files behind that nothing refers to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package

#: Payload bytes after which a task begins a new archive.
ARCHIVE_BYTES = 128 << 20
LEVEL = 3
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(key) -> str:
    return f"<urn:record:{'' if key is None else quote(str(key), safe='')}>"


def record(key, uri: str | None, payload: bytes, date: str, refers_to=None, revisit: bool = False) -> bytes:
    """One WARC record of an HTTP response; a revisit has the response's header but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(key),
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": _name(refers_to)}
    else:
        block += payload
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
    min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for every row into archives that are one gzip stream each; returns their paths.

    Among rows with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest key is a response and the others are revisits of it; rows that
    share that key are all responses, and so are rows whose payload no row with a
    key has.  A null payload is an empty one.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    kept = rows.groupBy("digest").agg(F.max("key").alias("response"))
    revisit = (F.octet_length("html") >= min_bytes) & F.col("response").isNotNull() & ~F.col("key").eqNullSafe(F.col("response"))
    rows = rows.join(kept, "digest").select("key", "url", "html", F.when(revisit, F.col("response")).alias("response"))

    def write(batches):
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        out, size = None, 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, pack, size = files.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(LEVEL, wbits=31), 0
                payload = row[2].encode()
                out.write(pack.compress(record(row[0], row[1], payload, date, row[3], row[3] is not None)))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    out.write(pack.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return cut_lineage(rows.mapInArrow(write, "path string"))


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file in pieces, whether it has one member or many."""
    unpack = zlib.decompressobj(wbits=31)
    while piece := stream.read(READ_BYTES):
        while piece:
            yield unpack.decompress(piece)
            piece = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(wbits=31)
    if rest := unpack.flush():
        yield rest


def _field(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + name.encode() + rb":[ \t]*(.*?)[ \t]*\r?$", head)
    return found[1].decode("utf-8", "replace") if found else None


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, header and trailing line breaks included."""
    held = bytearray()
    need = 0
    for piece in pieces:
        held += piece
        while len(held) >= max(need, 1):
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 4 + int(_field(bytes(held[:end]), "Content-Length") or 0) + 4
                continue
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with a gzip member per record; returns (path, index_path).

    The index has a line for each record: offset, length and record id.
    """
    ship_package(archives.sparkSession)

    def rewrite(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, source = fs.FileSystem.from_uri(path)
                target, base = fs.FileSystem.from_uri(folder)
                target.create_dir(base, recursive=True)
                name, at = uuid.uuid4().hex, 0
                with (
                    files.open_input_stream(source, compression=None) as read,
                    target.open_output_stream(f"{base}/{name}.warc.gz", compression=None) as out,
                    target.open_output_stream(f"{base}/{name}.idx", compression=None) as index,
                ):
                    for one in records(inflated(read)):
                        pack = zlib.compressobj(LEVEL, wbits=31)
                        member = pack.compress(one) + pack.flush()
                        out.write(member)
                        index.write(f"{at} {len(member)} {_field(one[: one.find(b'\r\n\r\n')], 'WARC-Record-ID')}\n".encode())
                        at += len(member)
                yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}.warc.gz"], "index_path": [f"{folder}/{name}.idx"]})

    n = max(1, archives.count())
    return cut_lineage(archives.select("path").repartition(n).mapInArrow(rewrite, "path string, index_path string"))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """(record_key, record_type, url, payload_bytes, payload_digest, refers_to[, payload]) of every record, found by its index.

    A revisit has the size and digest of the payload that it stands for, and no
    payload.  A response whose payload does not match its digest is an error.
    """
    ship_package(archives.sparkSession)
    names = ["record_key", "record_type", "url", "payload_bytes", "payload_digest", "refers_to"] + ["payload"] * with_payload

    def parse(member: bytes) -> list:
        head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
        http, _, body = rest.partition(b"\r\n\r\n")
        keys = [re.fullmatch(r"<urn:record:(.*)>", _field(head, f) or "") for f in ("WARC-Record-ID", "WARC-Refers-To")]
        key, refers = (m[1] or None if m else None for m in keys)
        digest, size, kind = (_field(head, "WARC-Payload-Digest") or "")[5:], int(_field(http, "Content-Length") or 0), _field(head, "WARC-Type")
        payload = None if kind == "revisit" else body[:size]
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError(f"record {key} does not match its digest")
        return [key, kind, _field(head, "WARC-Target-URI"), size, digest, refers] + [payload] * with_payload

    def read(batches):
        for batch in batches:
            for path, index_path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, source = fs.FileSystem.from_uri(path)
                with files.open_input_stream(fs.FileSystem.from_uri(index_path)[1], compression=None) as index:
                    places = [tuple(map(int, line.split(b" ", 2)[:2])) for line in index.read().splitlines()]
                with files.open_input_file(source) as file:
                    for i in range(0, len(places), 200):
                        rows = [parse(file.read_at(size, at)) for at, size in places[i : i + 200]]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    schema = "record_key string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string"
    n = max(1, archives.count())
    return archives.select("path", "index_path").repartition(n).mapInArrow(read, schema + ", payload binary" * with_payload)
