"""WARC archives: writing one gzip member per record, and a sequential reader.

Archives lie in a shared folder that every executor reaches (a mounted path or
any store Arrow's file systems open: hdfs, s3, gs). Each writing task streams
its rows into files of its own and reports them; only files reported by tasks
that Spark committed are read, so files of failed or repeated attempts do no
harm. Payloads stored before are written as revisit records that name the first
record with that payload and hold no payload themselves.

The reader never holds a whole archive: it inflates a member piece by piece,
takes exactly the header's Content-Length from it, hashes the payload on the
way and compares it with the digest in the header. Characters that a URI may
not hold are percent-encoded in the record's URL.

Null and odd input: a null payload is an empty one, a null URL leaves its
header out and is read back as null, a null id is read back as null. Of rows
with equal payloads that share the smallest id, each is written in full; null
ids count as larger than any other. An empty table gives no archive and no rows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import discard, materialize, scratch_path, share_code

RECORD_ID = "<urn:record:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, records long"
RECORDS = ("record_id string, record_type string, url string, payload_bytes long, payload_digest string, "
           "refers_to string, digest_ok boolean, payload binary")


class ArchiveError(ValueError):
    """The archive breaks off or does not follow the format."""


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_bytes(record_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                 date: str) -> bytes:
    """One record as a gzip member; a revisit when ``refers_to`` names the record that holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {RECORD_ID.format('' if record_id is None else record_id)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + deflate.flush()


class _Member:
    """Inflates one gzip member of a stream in pieces."""

    def __init__(self, stream, rest: bytes, piece: int):
        self.stream, self.piece = stream, piece
        self.inflate, self.raw, self.buffer = zlib.decompressobj(31), rest, b""

    def _more(self) -> bool:
        """Get more inflated bytes, at most a few pieces at once; false at the member's end."""
        while not self.inflate.eof:
            if not self.raw:
                self.raw = self.stream.read(self.piece)
                if not self.raw:
                    raise ArchiveError("the archive ends inside a record")
            out = self.inflate.decompress(self.raw, self.piece)
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if out:
                self.buffer += out
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        while (at := self.buffer.find(mark)) < 0:
            if not self._more():
                raise ArchiveError("a record's header does not end")
        found, self.buffer = self.buffer[:at], self.buffer[at + len(mark):]
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes, in pieces."""
        while size:
            if not self.buffer and not self._more():
                raise ArchiveError("a record is shorter than its Content-Length")
            piece, self.buffer = self.buffer[:size], self.buffer[size:]
            size -= len(piece)
            yield piece

    def end(self) -> bytes:
        """Check that only the closing line breaks are left; return the raw bytes after the member."""
        while self._more():
            pass
        if self.buffer != b"\r\n\r\n":
            raise ArchiveError("a record is longer than its Content-Length")
        return self.raw


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _id_of(uri: str | None) -> str | None:
    head, tail = RECORD_ID.split("{}")
    return (uri or "").removeprefix(head).removesuffix(tail) or None


def read_records(stream, keep_payload: bool = True, piece: int = 1 << 20) -> Iterator[dict]:
    """The records of an open archive in order, each a dict of the columns in ``RECORDS``."""
    rest = stream.read(piece)
    while rest:
        member = _Member(stream, rest, piece)
        warc = _fields(member.until(b"\r\n\r\n"))
        length = int(warc["content-length"])
        http = {}
        if warc.get("content-type", "").startswith("application/http"):
            start = member.until(b"\r\n\r\n")
            http, length = _fields(start), length - len(start) - 4
        sha, kept, size = hashlib.sha1(), [], 0
        for part in member.take(length):
            sha.update(part)
            size += len(part)
            if keep_payload:
                kept.append(part)
        revisit = warc["warc-type"] == "revisit"
        own = base32_sha1(sha.digest())
        digest = warc.get("warc-payload-digest", f"sha1:{own}").removeprefix("sha1:")
        yield {"record_id": _id_of(warc["warc-record-id"]), "record_type": warc["warc-type"],
               "url": warc.get("warc-target-uri"), "payload_bytes": int(http.get("content-length", 0)) if revisit else size,
               "payload_digest": digest, "refers_to": _id_of(warc.get("warc-refers-to")),
               "digest_ok": None if revisit else digest == own,
               "payload": b"".join(kept) if keep_payload and not revisit else None}
        rest = member.end() or stream.read(piece)


def write_archives(pages: DataFrame, folder: str, record_id: str, url: str, payload: str,
                   min_revisit_bytes: int = 0, archive_bytes: int = 1 << 30,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row into archives below ``folder`` and return their paths and record counts.

    Payloads of at least ``min_revisit_bytes`` that occur again are written once, with the smallest id.
    """
    share_code(pages.sparkSession)
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(record_id).alias("id"), F.col(url).cast("string").alias("url"), body.alias("payload"),
                        F.sha1(body).alias("digest"))
    # Few payloads repeat, so their list is usually small enough for Spark to broadcast and the pages stay put.
    repeated = materialize(rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                           .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
                           "repeated-payloads")
    rows = (rows.join(repeated, "digest", "left")
            .select(F.col("id").cast("string"), "url", "payload", "digest",
                    F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("refers_to")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base)
        out, done = None, []
        for batch in batches:
            columns = [batch.column(i) for i in range(5)]
            for i in range(batch.num_rows):
                row_id, row_url, content, digest, refers = (c[i].as_py() for c in columns)
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, count = files.open_output_stream(f"{base}/{name}", compression=None), 0
                out.write(record_bytes(row_id, row_url, content, base32_sha1(bytes.fromhex(digest)), refers, date))
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", count))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    archives = materialize(rows.mapInArrow(write, ARCHIVES), "archives")
    discard(repeated)
    return archives


def read_archives(archives: DataFrame, keep_payload: bool = True, batch_bytes: int = 1 << 24) -> DataFrame:
    """Read the archives whose ``path`` a table lists, one task streaming each file from start to end."""
    share_code(archives.sparkSession)

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                        ("digest_ok", pa.bool_()), ("payload", pa.binary())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, inner = fs.FileSystem.from_uri(path)
                with files.open_input_stream(inner, compression=None) as stream:
                    rows, held = [], 0
                    for record in read_records(stream, keep_payload):
                        rows.append(record)
                        held += 200 + len(record["payload"] or b"")
                        if held >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    n = max(1, archives.count())
    return archives.select("path").repartition(n).mapInArrow(read, RECORDS)


def archive_round_trip(spark: SparkSession, pages: DataFrame, record_id: str = "page_id", url: str = "url",
                       payload: str = "html") -> DataFrame:
    """Archive a table of pages in the session's shared folder and read the archives back, without payloads."""
    archives = write_archives(pages, scratch_path(spark, "warc"), record_id, url, payload)
    return read_archives(archives, keep_payload=False)
