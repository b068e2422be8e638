"""WARC archives of web pages: one gzip member per record, written and read in parallel.

Tasks write archive files to a shared folder through its file system and report the names of the
finished ones, so files of failed attempts are never read. Reading takes one archive per task at a
time and decompresses it piece by piece.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.sources.workspace import checkpoint_root

ARCHIVE_BYTES = 32_000_000
_PIECE = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, verified boolean"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(page_id: int | None, url: str | None, payload: bytes, original: int | None, digest: str) -> bytes:
    """A gzip member with one record: a response, or a revisit of the page ``original`` without payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%:/?#[]@!$&'()*+,;=~"))
    if original is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives; returns their ``path`` and ``records``.

    A null html is an empty payload. Of pages with equal payloads of at least ``least_revisit_bytes``, the
    one with the smallest id is stored and the others refer to it; rows that repeat this id are stored
    again. Pages without an id refer to others but are not referred to. Other columns are left out.
    """
    folder = re.sub("^file:/(?!/)", "file:///", folder)
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    firsts = (
        rows.where(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("sha")
        .agg(F.min("page_id").alias("first_id"))
    )
    rows = rows.join(firsts, "sha", "left").select(
        "page_id", "url", "payload", "sha", F.expr("if(page_id <=> first_id, null, first_id)").alias("original")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, path, size, records = None, "", 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    path, size, records = f"{folder}/{uuid.uuid4()}.warc.gz", 0, 0
                    store, name = fs.FileSystem.from_uri(path)
                    out = store.open_output_stream(name, compression=None)
                page_id, original = (None if pd.isna(x) else int(x) for x in (row.page_id, row.original))
                digest = base64.b32encode(bytes.fromhex(row.sha)).decode()
                size += out.write(record_member(page_id, row.url, bytes(row.payload), original, digest))
                records += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    # page ids as decimals keep large ids exact where some are null
    exact = rows.withColumn("page_id", F.col("page_id").cast("string")).withColumn(
        "original", F.col("original").cast("string")
    )
    checkpoint_root(pages.sparkSession)
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    return exact.mapInPandas(write, "path string, records long").checkpoint()


@dataclass
class _Record:
    """A record under construction: headers first, then as many bytes as they announce."""

    head: dict[str, str] | None = None
    buffer: bytearray = field(default_factory=bytearray)

    def feed(self, data: bytes) -> None:
        self.buffer += data
        if self.head is None and (end := self.buffer.find(b"\r\n\r\n")) >= 0:
            lines = bytes(self.buffer[:end]).decode().split("\r\n")
            if not lines[0].startswith("WARC/"):
                raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
            self.head = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines[1:])}
            del self.buffer[: end + 4]

    def finish(self) -> tuple[dict[str, str], bytes, bytes]:
        """Headers, HTTP headers and payload, once the member has ended."""
        length = int(self.head["content-length"]) if self.head else -1
        if length < 0 or len(self.buffer) != length + 4 or self.buffer[length:] != b"\r\n\r\n":
            raise ValueError("a record is not as long as its header says")
        http, _, payload = bytes(self.buffer[:length]).partition(b"\r\n\r\n")
        return self.head, http, payload


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Records of an archive in order, holding one of them at a time."""
    member, record = zlib.decompressobj(31), _Record()
    while data := stream.read(_PIECE):
        while data:
            record.feed(member.decompress(data))
            data = member.unused_data
            if member.eof:
                yield record.finish()
                member, record = zlib.decompressobj(31), _Record()
    if record.head is not None or record.buffer:
        raise ValueError("the archive ends within a record")


def _row(head: dict[str, str], http: bytes, payload: bytes, with_payload: bool) -> tuple:
    page_id, original = (
        int(urn[10:-1]) if len(urn := head.get(name, "")) > 11 else None for name in ("warc-record-id", "warc-refers-to")
    )
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    announced = int(http.lower().rpartition(b"content-length: ")[2])
    stored = head["warc-type"] == "response"
    return (
        page_id,
        head.get("warc-target-uri"),
        head["warc-type"],
        original,
        announced,
        digest,
        payload if with_payload and stored else None,
        not stored or (len(payload) == announced and payload_digest(payload) == digest),
    )


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives named in ``path``; one row per record.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for revisits too; ``payload`` is
    null for revisits. ``verified`` is false where a payload doesn't match its digest or length. A file
    that is cut short or holds something else stops the job with its name. No archives give no rows.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                try:
                    for record in read_records(stream):
                        rows.append(_row(*record, with_payload))
                        size += len(record[2])
                        if size > ARCHIVE_BYTES or len(rows) >= 10_000:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, size = [], 0
                except (ValueError, zlib.error) as error:
                    raise ValueError(f"{path}: {error}") from error
            yield pd.DataFrame(rows, columns=names, dtype=object)

    return archives.select("path").mapInPandas(read, RECORDS)
