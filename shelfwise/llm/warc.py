"""Web pages written to WARC archives, and a reader that salvages damaged ones.

Each record is a gzip member of its own.  Where a record fails its checks, the reader
looks for the next valid member or version line, goes on from there, and reports the bytes
it had to leave out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import fresh_dir, stored

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
ARCHIVE_BYTES = 64 << 20  # a new archive begins beyond this size, so a reader can hold one in memory
ENTRY = "archive string, start bigint, end bigint, problem string, record_id string, record_type string, refers_to string, payload_digest string, payload_bytes bigint"


class Entry(NamedTuple):
    """A record, or with `problem` set a gap of bytes that hold none."""

    start: int
    end: int
    problem: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record; a revisit names the response and leaves the payload out."""
    block = b"" if refers_to is not None else payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "text/html",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{quote(refers_to)}>"
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes | memoryview, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the plain record at `at`; ValueError if it fails a check."""
    stop = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or stop < 0:
        raise ValueError("no header")
    headers = dict(line.split(": ", 1) for line in data[at:stop].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    size = headers.get("Content-Length", "")
    if not size.isdigit():
        raise ValueError("no length")
    end = stop + 4 + int(size)
    payload = data[stop + 4:end]
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    if headers.get("WARC-Type") != "revisit" and (told := headers.get("WARC-Payload-Digest")) and told != f"sha1:{digest_of(payload)}":
        raise ValueError("wrong digest")
    return headers, payload, end + 4


def unpack(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int]:
    """Contents and end of the gzip member at `at`."""
    reader, out, place = zlib.decompressobj(31), [], at
    while not reader.eof:
        part = data[place:place + step]
        if not part:
            raise ValueError("cut off")
        out.append(reader.decompress(part))
        place += len(part)
    return b"".join(out), place - len(reader.unused_data)


def read_one(data: bytes, at: int) -> Entry:
    if data.startswith(MEMBER, at):
        plain, end = unpack(data, at)
        headers, payload, used = parse(plain, 0)
        if used != len(plain):
            raise ValueError("more than a record")
    else:
        headers, payload, end = parse(data, at)
    return Entry(at, end, None, headers, payload)


def salvage(data: bytes) -> Iterator[Entry]:
    """All valid records of an archive in order, and the gaps between them with the first check that failed."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            entry = read_one(data, at)
        except (ValueError, zlib.error) as failed:
            if gap is None:
                gap, problem = at, str(failed)
            found = [x for x in (data.find(MEMBER, at + 1), data.find(VERSION, at + 1)) if x >= 0]
            at = min(found, default=len(data))
            continue
        if gap is not None:
            yield Entry(gap, at, problem)
            gap = None
        yield entry
        at = entry.end
    if gap is not None:
        yield Entry(gap, len(data), problem)


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file named by URI."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def archived(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write rows of (page_id, url, html, refers_to) to archives; one row for each archive written.

    A task that runs again writes files of new names.  Only those of the attempt that ended are listed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = opened(folder)
        system.create_dir(top, recursive=True)
        out, names = None, []
        for rows in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{top}/{names[-1]}", compression=None)
                out.write(record(page_id, url, html.encode(), refers_to, date))
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], names=["archive"])

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "archive string")


def read_archives(archives: DataFrame) -> DataFrame:
    """Records and gaps of the archives named in column `archive`; a gap has a `problem` and no record id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64() if c.endswith("bigint") else pa.string() for c in ENTRY.split(", ")]
        name = lambda h, k: h[k][len("<urn:page:"):-1] if k in h else None
        for rows in batches:
            for archive in rows.column("archive").to_pylist():
                system, path = opened(archive)
                with system.open_input_stream(path, compression=None) as source:
                    data = source.read()
                found = []
                for e in salvage(data):
                    h = e.headers or {}
                    size = h.get("WARC-Payload-Length", str(len(e.payload or b"")))
                    found.append((archive, e.start, e.end, e.problem, name(h, "WARC-Record-ID"), h.get("WARC-Type"),
                                  name(h, "WARC-Refers-To"), h.get("WARC-Payload-Digest", "")[5:] or None, int(size) if h else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)],
                                                 names=[c.split()[0] for c in ENTRY.split(", ")])

    return archives.select("archive").mapInArrow(run, ENTRY)


def with_responses(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Text columns page_id, url, html, and `refers_to`: the page of the same payload that holds the response.

    Of equal payloads of `least_bytes` or more, the largest page_id is the response.  Null html is empty.
    Rows that repeat the largest id are all responses; null ids refer to an equal page that has one.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    best = rows.groupBy("digest").agg(F.max("page_id").alias("best"))
    other = (F.octet_length("html") >= least_bytes) & F.col("best").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("best"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return rows.join(best, "digest").select(text("page_id").alias("page_id"), "url", "html", F.when(other, text("best")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to archives below `folder` (one of its own in the shared folder by default) and list these."""
    return stored(archived(with_responses(pages), folder or fresh_dir(pages.sparkSession, "archives"), date), "archive-names")
