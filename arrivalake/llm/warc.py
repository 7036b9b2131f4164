"""Web archives (WARC 1.1): a writer that stores equal payloads once, and a salvage reader.

The reader checks each record's compression, length and payload digest. Where a check fails, it
searches for the next member or version line that begins a valid record, goes on from there, and
reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.llm import files
from arrivalake.llm.shared import new_folder, store

VERSION = b"WARC/1.1\r\n"
#: Files are closed at about this size.
FILE = 32 << 20
STEP = 1 << 16
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
#: After a damaged member: its bytes may hold a stored copy of the version line, which never begins a line there.
_AFTER_MEMBER = re.compile(rb"\x1f\x8b\x08|(?<=\n)WARC/1\.")
_HEAD = re.compile(rb"WARC/1\.\d\r?\n")
_LENGTH = re.compile(r"[0-9]{1,18}")
_NUMBER = re.compile(r"-?[0-9]{1,19}")


class Record(NamedTuple):
    """A record; ``start`` is where it, or the member that holds it, begins in the file."""

    start: int
    headers: dict[str, str]
    payload: bytes

    def header(self, name: str) -> str:
        """A header's value, whatever case its name is written in; empty when it is missing."""
        return _header(self.headers, name)


def _header(headers: dict[str, str], name: str) -> str:
    return next((v for k, v in headers.items() if k.lower() == name.lower()), "")


class Gap(NamedTuple):
    start: int
    end: int
    reason: str


class Damaged(ValueError):
    """A record that fails a check."""


def pack_record(headers: dict[str, str], payload: bytes, packed: bool = True) -> bytes:
    """One record, as a gzip member of its own when ``packed``."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(payload))}).items())
    data = VERSION + lines.encode() + b"\r\n" + payload + b"\r\n\r\n"
    if not packed:
        return data
    c = zlib.compressobj(6, wbits=31)
    return c.compress(data) + c.flush()


def _member(source: BinaryIO, start: int) -> tuple[bytes, int]:
    """The whole gzip member that begins at ``start``, and where it ends."""
    source.seek(start)
    d, out, at = zlib.decompressobj(31), [], start
    while not d.eof:
        part = source.read(STEP)
        if not part:
            raise Damaged("member is cut off")
        try:
            out.append(d.decompress(part))
        except zlib.error as e:
            raise Damaged(f"member doesn't decompress: {e}") from e
        if len(out) == 1 and not _HEAD.match(out[0][:16]):
            raise Damaged("member holds no record")
        at += len(part)
    return b"".join(out), at - len(d.unused_data)


def _record(source: BinaryIO, start: int, size: int) -> tuple[Record, int]:
    """The record whose version line is at ``start`` and where it ends; ``size`` is where the source ends."""
    source.seek(start)
    if not _HEAD.match(source.readline(64)):
        raise Damaged("no version line")
    headers = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, colon, value = line.partition(b":")
        if not colon:
            raise Damaged("header without colon")
        headers[name.decode("utf-8", "replace").strip()] = value.decode("utf-8", "replace").strip()
    digits = _header(headers, "Content-Length")
    if not _LENGTH.fullmatch(digits):
        raise Damaged("no length")
    at, length = source.tell(), int(digits)
    source.seek(min(at + length, size))  # the end is checked first, so a wrong length reads nothing
    if source.read(4) != b"\r\n\r\n":
        raise Damaged("length doesn't match")
    source.seek(at)
    payload = source.read(length)
    kind, _, digest = _header(headers, "WARC-Payload-Digest").partition(":")
    if kind.lower() == "sha256" and _header(headers, "WARC-Type") != "revisit" and hashlib.sha256(payload).hexdigest() != digest.lower():
        raise Damaged("payload digest doesn't match")
    return Record(start, headers, payload), at + length + 4


def _found(source: BinaryIO, start: int, size: int) -> tuple[list[Record | Gap], int]:
    """What begins at ``start``, a record or a member with one or more, and where it ends.

    Bytes inside a member have no place in the file, so damage there is a gap over the member.
    """
    source.seek(start)
    if source.read(3) != b"\x1f\x8b\x08":
        record, end = _record(source, start, size)
        return [record], end
    data, end = _member(source, start)
    inside = list(salvage(io.BytesIO(data)))
    gaps = [x for x in inside if isinstance(x, Gap)]
    records: list[Record | Gap] = [x._replace(start=start) for x in inside if isinstance(x, Record)]
    if not records:
        raise Damaged(gaps[0].reason)
    return records + [Gap(start, end, f"part of a member: {g.reason}") for g in gaps[:1]], end


def _next_start(source: BinaryIO, at: int) -> int | None:
    """Where the next member or version line may begin, at ``at`` or later; a byte at least precedes it."""
    source.seek(at - 1)
    start = _AFTER_MEMBER if source.read(1) == b"\x1f" else _START
    at -= 1  # for the line end before a version line
    source.seek(at)
    held = b""
    while part := source.read(STEP):
        held += part
        if m := start.search(held, 1):
            return at + m.start()
        at, held = at + max(0, len(held) - 8), held[-8:]
    return None


def salvage(source: BinaryIO) -> Iterator[Record | Gap]:
    """All valid records in order, with a gap for each run of bytes between them.

    Holds one record or one compressed member in memory at a time.
    """
    source = io.BufferedReader(source, 4 * STEP) if not isinstance(source, (io.BytesIO, io.BufferedReader)) else source
    size = source.seek(0, 2)
    at, lost, reason = 0, None, ""
    while at < size:
        try:
            found, end = _found(source, at, size)
        except Damaged as e:
            if lost is None:
                lost, reason = at, str(e)
            at = _next_start(source, at + 1) or size
            continue
        if lost is not None:
            yield Gap(lost, at, reason)
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield Gap(lost, size, reason)


def _write(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, size, rows = None, "", 0, 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    path, size, rows = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0  # a repeated attempt writes files of its own
                    out = files.create(path)
                headers = {"WARC-Type": page["record_type"], "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": "1970-01-01T00:00:00Z",
                           "WARC-Target-URI": re.sub(r"[\r\n]", " ", page["url"] or ""), "Content-Type": "text/html; charset=utf-8",
                           "WARC-Payload-Digest": f"sha256:{page['digest']}", "X-Payload-Length": str(page["bytes"])}
                headers |= {k: str(page[v]) for k, v in (("X-Page-ID", "page_id"), ("X-Refers-To-Page", "refers_to")) if page[v] is not None}
                if page["record_type"] == "revisit":
                    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                data = pack_record(headers, page["payload"] or b"")
                out.write(data)
                size, rows = size + len(data), rows + 1
                if size >= FILE:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [rows]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [rows]})

    return run


def write_archives(pages: DataFrame, folder: str | None = None, least: int = 100) -> DataFrame:
    """Writes a record for every page (page_id, url, html) and returns the list of files.

    Payloads are the html in UTF-8, null as empty. Of pages with equal payloads of at least
    ``least`` bytes, the one with the smallest page_id is a response and the others are revisits of
    it without payload. Rows that repeat that smallest page_id are responses too.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"))
    shared = (pages.where(F.col("bytes") >= least).select("page_id", "digest").groupBy("digest")
              .agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1").select("digest", "first"))
    rows = pages.join(store(shared, "shared-payloads"), "digest", "left")
    again = F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull())
    rows = rows.select("page_id", "url", F.when(~again, F.col("payload")).alias("payload"), "bytes", "digest",
                       F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to"))
    return store(rows.mapInArrow(_write(folder), "path string, records bigint"), "archive-files")


ENTRIES = "path string, start bigint, end bigint, reason string, page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
_COLUMNS = [c.split()[0] for c in ENTRIES.split(", ")]


def _entry(path: str, found: Record | Gap) -> tuple:
    if isinstance(found, Gap):
        return path, found.start, found.end, found.reason, None, None, None, None, None, None
    kind = found.header("WARC-Type") or None
    whole = kind != "revisit"
    digest = hashlib.sha256(found.payload).hexdigest() if whole else found.header("WARC-Payload-Digest").removeprefix("sha256:")
    return (path, found.start, None, None, _number(found, "X-Page-ID"), found.header("WARC-Target-URI") or None, len(found.payload) if whole else _number(found, "X-Payload-Length"),
            digest, kind, _number(found, "X-Refers-To-Page"))


def _number(record: Record, name: str) -> int | None:
    """A header that holds a 64-bit integer; null where it doesn't."""
    text = record.header(name)
    return n if _NUMBER.fullmatch(text) and -2**63 <= (n := int(text)) < 2**63 else None


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"bigint": pa.int64(), "string": pa.string()}
    kinds = [types[c.split()[1]] for c in ENTRIES.split(", ")]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with files.reading(path) as source:
                rows = []
                for found in salvage(source):
                    rows.append(_entry(path, found))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=_COLUMNS)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=_COLUMNS)


def read_archives(listed: DataFrame) -> DataFrame:
    """What the files in column ``path`` hold: a row per record, and one with a ``reason`` per quarantined gap."""
    paths = listed.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(_read, ENTRIES)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Writes all pages to archives and returns what the archives hold of each.

    Raises ``Damaged`` when an archive can't be read back whole, so no page is missing unnoticed.
    """
    found = store(read_archives(write_archives(pages)), "archive-entries")
    gaps = found.where("reason is not null").select("path", "start", "end", "reason").limit(5).collect()
    if gaps:
        raise Damaged("archives can't be read back whole: " + "; ".join(f"{g['path']} {g['start']}-{g['end']}: {g['reason']}" for g in gaps))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
