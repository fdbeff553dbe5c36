"""Web archives (WARC 1.1): writing pages, and reading archives that may be damaged.

Every record is a gzip member of its own.  A page whose payload another page has already
is written as a `revisit` record that refers to it.

The reader checks each record: the member's checksum, the version line, the stated length
and the digests.  After a failed check it looks for the next place where a valid member or
record begins and goes on from there.  What it passed over comes back as a gap, with its
place in the file and the reason.  Archives may also be plain files, or hold members of
several records.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from gzip import compress
from hashlib import sha1
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.joins import MAX_BROADCAST_ROWS
from panelcast.session import work_dir, write_table

# A member without content.  Readers skip it, so it can stand between the members that
# Spark's text files hold as lines.
SEPARATOR = compress(b"", mtime=0)
PAGE_ID = "urn:x-page:"
READ_BYTES = 1 << 20
HEADER_BYTES = 1 << 16

_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
_FOUND = (
    "file string, offset long, length long, problem string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def digest_of(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page as a gzip member.  With `refers_to`, the payload itself is left out.

    A page without an id is named by its payload."""
    digest = digest_of(payload)
    name = f"urn:sha1:{digest}" if page_id is None else f"{PAGE_ID}{page_id}"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date}
    # White space and control characters would end the line.
    fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or name)
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{PAGE_ID}{refers_to}>"
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{digest_of(block)}"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n", 6, mtime=0)


class Damaged(ValueError):
    """A check of a record failed."""


class _File:
    """Random access to a file, one part of which is held at a time."""

    def __init__(self, file: Any):
        file.seek(0, 2)
        self.file, self.size, self.start, self.part = file, file.tell(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        if at < self.start or min(at + n, self.size) > self.start + len(self.part):
            self.file.seek(at)
            self.start, self.part = at, self.file.read(max(n, READ_BYTES))
        return self.part[at - self.start : at - self.start + n]

    def next_start(self, at: int) -> int:
        """Where, from `at` on, a member or a version line may begin."""
        while at < self.size:
            part = self.read(at, READ_BYTES)
            if found := _START.search(part):
                return at + found.start()
            # The longest pattern has ten bytes, nine of which may end this part.
            at += max(1, len(part) - 9) if at + len(part) < self.size else len(part)
        return self.size


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class Record(NamedTuple):
    record_type: str
    record_id: str
    target_uri: str | None
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def _header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Fields of the record that `data` begins with, and where its block begins and ends."""
    end = data.find(b"\r\n\r\n")
    if end < 0 or not re.match(rb"WARC/\d\.\d\r\n", data):
        raise Damaged("no version line or no end of the header")
    fields, lines = _fields(data[:end]), data[:end].count(b"\r\n") - data[:end].count(b"\r\nWARC-Concurrent-To:")
    if len(fields) - ("warc-concurrent-to" in fields) < lines:
        # Two records run together where the end of the first is lost.
        raise Damaged("a field is repeated")
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no length")
    return fields, end + 4, end + 4 + int(length)


def _checked(fields: dict[str, str], block: bytes) -> Record:
    def check(name: str, data: bytes) -> None:
        kind, _, stated = fields.get(name, "").partition(":")
        if kind.lower() == "sha1" and stated.upper() != digest_of(data):
            raise Damaged(f"{name} differs")

    check("warc-block-digest", block)
    kind, payload, size = fields.get("warc-type", ""), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            stated = _fields(head).get("content-length", "")
            size = int(stated) if stated.isdecimal() else size
    if kind != "revisit":
        check("warc-payload-digest", payload)
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2].upper() if kind == "revisit" else digest_of(payload)
    names = (fields.get(f"warc-{name}", "").strip("<>") or None for name in ("record-id", "target-uri", "refers-to"))
    return Record(kind, *names, digest, size, None if kind == "revisit" else payload)


def _member(file: _File, at: int) -> tuple[list[Record], int]:
    """The records of the gzip member at `at`, and the member's end."""
    unpack, content, to = zlib.decompressobj(31), [], at
    while not unpack.eof:
        # Most members are small; the longer ones are read in larger steps.
        part = file.read(to, HEADER_BYTES if to == at else READ_BYTES)
        if not part:
            raise Damaged("the member has no end")
        try:
            content.append(unpack.decompress(part))
        except zlib.error as e:
            raise Damaged(f"the member can't be unpacked: {e}") from e
        to += len(part) - len(unpack.unused_data)
    data, records = b"".join(content), []
    while data:
        fields, begin, end = _header(data)
        if data[end : end + 4] != b"\r\n\r\n":
            raise Damaged("the length is wrong")
        records.append(_checked(fields, data[begin:end]))
        data = data[end + 4 :]
    return records, to


def _plain(file: _File, at: int) -> tuple[list[Record], int]:
    """The record without compression at `at`, and its end."""
    fields, begin, end = _header(file.read(at, HEADER_BYTES))
    # A wrong length may be a huge one, so the end is looked at before the block is read.
    if at + end + 4 > file.size or file.read(at + end, 4) != b"\r\n\r\n":
        raise Damaged("the length is wrong")
    return [_checked(fields, file.read(at + begin, end - begin))], at + end + 4


def salvage(source: Any) -> Iterator[tuple[int, int, str | None, Record | None]]:
    """(offset, length, problem, record) of everything in a file: records, and gaps, which
    have a problem and no record."""
    file, at, lost, problem = _File(source), 0, -1, ""
    while at < file.size:
        try:
            records, end = (_member if file.read(at, 2) == b"\x1f\x8b" else _plain)(file, at)
        except Damaged as e:
            if lost < 0:
                lost, problem = at, str(e)
            at = file.next_start(at + 1)
            continue
        if lost >= 0:
            yield lost, at - lost, problem, None
            lost = -1
        for record in records:
            yield at, end - at, None, record
        at = end
    if lost >= 0:
        yield lost, file.size - lost, problem, None


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _FOUND.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in _FOUND.split(", ")]
    nothing = Record(*[None] * len(Record._fields))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], names=names)

    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, inner = FileSystem.from_uri(path)
            with system.open_input_file(inner) as source:
                for *place, record in salvage(source):
                    *about, payload = record or nothing
                    rows.append((path, *place, *about, payload if payloads else None))
                    size += 1000 + len(payload or b"") * payloads
                    if size > 16 * READ_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
    yield batch_of(rows)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record and gap of the archives in the folder `path`.

    Columns: `file`, `offset` and `length` (of the record's member, if it has one), `problem`
    (null for records; gaps have nothing else), `record_type`, `record_id`, `target_uri`,
    `refers_to`, `payload_digest` (SHA-1, base32), `payload_bytes` and, unless `payloads` is
    false, `payload`.  A revisit states digest and size of the payload that it refers to and has
    none itself.  A file is read by one task, a record at a time."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path")
    return files.mapInArrow(partial(_read, payloads=payloads), _FOUND)


def _write(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, 256):
            some = zip(*(column.to_pylist() for column in batch.slice(row, 256).columns))
            members = [page_record(i, url, payload, first, date) for i, url, payload, first in some]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html", least_bytes: int = 0
) -> None:
    """Write a record per page into gzip-compressed archives in the new folder `path`.

    Of pages with equal payloads of at least `least_bytes`, that with the smallest id is a
    response and the others revisit it; smaller payloads are always written out.  A null text is
    empty.  A page without an id counts as later than all others, and stays a response if no page
    with an id has its payload.  Pages that share the smallest id are all responses.

    Spark writes the files, so a lost task leaves none behind.  They end in .txt, although they
    are archives."""
    payload = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("print", F.when(F.length("payload") >= least_bytes, F.sha2("payload", 256)))
    repeated = rows.where("print is not null").groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = write_table(repeated.where("n > 1 and first is not null"), "warc-repeated")
    if repeated.count() > MAX_BROADCAST_ROWS:
        # The most frequent payloads are few by their share of all pages.  The others are joined
        # by a shuffle, in which pages that are done already lie under keys of their own.
        share = F.col("n") * MAX_BROADCAST_ROWS > pages.count()
        rows = rows.join(F.broadcast(repeated.where(share).select("print", "first")), "print", "left")
        rest = repeated.where(~share).select(F.col("print").alias("key"), F.col("first").alias("other"))
        open_key = F.when(F.col("first").isNull(), F.col("print"))
        rows = rows.withColumn("key", F.coalesce(open_key, F.xxhash64("id", "url").cast("string"))).join(rest, "key", "left")
        rows = rows.withColumn("first", F.coalesce("first", "other"))
    else:
        rows = rows.join(F.broadcast(repeated.select("print", "first")), "print", "left")
    refers_to = F.when(F.col("id").isNull() | (F.col("id") > F.col("first")), F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = rows.select("id", "url", "payload", refers_to.alias("first")).mapInArrow(partial(_write, date=date), "member binary")
    lines = members.select(F.col("member").cast("string"))
    lines.write.option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR.decode("latin-1")).text(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives, as their records tell when read back."""
    path = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = {name: F.regexp_extract(name, f"^{PAGE_ID}(-?[0-9]+)$", 1).try_cast("long") for name in ("record_id", "refers_to")}
    return read_archives(spark, path, payloads=False).where("problem is null").select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to")
    )
