"""Web archives: a writer that stores equal pages once, and a reader that survives damage.

The writer makes one compressed WARC member per page.  Pages with equal payloads
become one ``response`` and ``revisit`` records that refer to it.

The reader checks every record: the member's checksum, the record's framing, and
the block's digest.  Where a check fails it searches for the next place that
starts a sound record, a gzip member or a plain version line, goes on from
there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.storage import new_folder, open_output, read_table, shuffle_partitions, written

_GZIP, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_LINE = re.compile(re.escape(_VERSION))
_MEMBER = re.compile(re.escape(_GZIP) + b"|" + re.escape(_VERSION))
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK, _PIECE = 1 << 20, 1 << 14
_NO_ID = 1 << 64


class Damaged(ValueError):
    """A record that fails one of its checks."""


def record_id(page_id: int | None) -> str:
    """A record's identifier: a UUID whose number is the page's id."""
    return f"<urn:uuid:{uuid.UUID(int=_NO_ID if page_id is None else page_id & (_NO_ID - 1))}>"


def page_of(identifier: str) -> int | None:
    """The page id behind :func:`record_id`."""
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    return None if number == _NO_ID else number - _NO_ID * (number >= _NO_ID // 2)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload if ``refers_to`` is given."""
    digest = hashlib.sha256(payload).hexdigest()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    kind = "response" if refers_to is None else "revisit"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": record_id(refers_to)}
    fields |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def first_copies(pages: DataFrame, least_bytes: int, key: str = "page_id", text: str = "html") -> DataFrame:
    """Add ``refers_to``: the smallest key among equal payloads of ``least_bytes`` or more, null for that row itself.

    The copies of one payload are dealt into slices before they are compared,
    so that a payload that many rows share doesn't meet in one task.
    """
    parts = shuffle_partitions(pages.sparkSession)
    payload = F.coalesce(F.col(text), F.lit(""))
    keyed = pages.withColumns({
        "_digest": F.when(F.octet_length(payload) >= least_bytes, F.sha2(payload.cast("binary"), 256)),
        "_slice": F.pmod(F.xxhash64(key), F.lit(parts)),
    })
    slices = keyed.where("_digest is not null").groupBy("_digest", "_slice").agg(F.min(key).alias("_least"))
    least = slices.groupBy("_digest").agg(F.min("_least").alias("_first"))
    firsts = slices.select("_digest", "_slice").join(least, "_digest")
    joined = keyed.join(firsts, ["_digest", "_slice"], "left")
    return joined.select(*pages.columns, F.when(F.col("_first") != F.col(key), F.col("_first")).alias("refers_to"))


def write_archives(
    pages: DataFrame, folder: str | None = None, least_bytes: int = 100, file_bytes: int = 1 << 28, date: str | None = None
) -> DataFrame:
    """Write ``page_id, url, html`` as compressed archives; returns their list (``file, records``).

    A null html is an empty payload, a null url is written as about:blank.
    Payloads below ``least_bytes`` are always stored.  Rows that share page id
    and payload are all responses.  An empty table gives no archives.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        part, out, name, size, records = TaskContext.get().partitionId(), None, "", 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, size, records = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = open_output(name)
                member = gzip.compress(record(page_id, url, (html or "").encode(), refers_to, date), 6, mtime=0)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"file": name, "records": records}])
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "records": records}])

    rows = first_copies(pages.select("page_id", "url", "html"), least_bytes)
    return written(rows.mapInArrow(write, "file string, records long"), "archive-list")


class _Window:
    """Bytes that are read in order; those behind the reader's place are let go."""

    def __init__(self):
        self.start, self.held = 0, b""

    def more(self, at: int, count: int) -> bytes:
        """``count`` bytes or more from ``at`` on, fewer only where they end."""
        raise NotImplementedError

    def read(self, at: int, count: int) -> bytes:
        """``count`` bytes from ``at`` on, fewer only where they end."""
        if not self.start <= at <= self.start + len(self.held):
            self.start, self.held = at, b""
        skip = at - self.start
        lacking = skip + count - len(self.held)
        if lacking > 0:
            self.held = self.held[skip:] + self.more(self.start + len(self.held), lacking)
            self.start, skip = at, 0
        return self.held[skip : skip + count]

    def find(self, pattern: re.Pattern, at: int) -> int | None:
        """The first place from ``at`` on where ``pattern`` matches."""
        while chunk := self.read(at, _CHUNK):
            if found := pattern.search(chunk):
                return at + found.start()
            if len(chunk) < _CHUNK:
                break
            at += len(chunk) - len(_VERSION) + 1
        return None


class _File(_Window):
    """A file of any size."""

    def __init__(self, file):
        super().__init__()
        self.file, self.size = file, file.size()

    def more(self, at: int, count: int) -> bytes:
        if at >= self.size:
            return b""
        self.file.seek(at)
        return self.file.read(min(max(count, _CHUNK), self.size - at))


class _Member(_Window):
    """The content of the gzip member at ``end``, which moves on to the member's end."""

    def __init__(self, file: _File, end: int):
        super().__init__()
        self.file, self.end, self.damage = file, end, ""
        self.inflate = zlib.decompressobj(31)

    def more(self, at: int, count: int) -> bytes:
        parts, size = [], 0
        while size < count and not self.inflate.eof and not self.damage:
            piece = self.file.read(self.end, _PIECE)
            try:
                part = self.inflate.decompress(piece, _PIECE)
            except zlib.error:
                self.damage = "member"
                break
            # At the member's end both attributes may hold the bytes behind it.
            rest = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            self.end += len(piece) - len(rest)
            if not piece and not part:
                self.damage = "truncated"
            parts.append(part)
            size += len(part)
        return b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _record(source: _Window, at: int) -> tuple[dict[str, str], bytes, int]:
    """Fields and block of the record at ``at``, and where it ends."""
    room = 1 << 12
    while (size := source.read(at, room).find(b"\r\n\r\n")) < 0 and room < _CHUNK:
        room <<= 4
    head = source.read(at, max(size, 0))
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not head.startswith(_VERSION) or not length.isdigit() or "warc-type" not in fields:
        raise Damaged("header")
    first, last = size + 4, size + 4 + int(length)
    if isinstance(source, _File) and at + last + 4 > source.size:
        raise Damaged("truncated")
    data = source.read(at, last + 4)
    if data[last:] != b"\r\n\r\n":
        raise Damaged("length")
    block = data[first:last]
    kind, _, digest = fields.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(block).hexdigest() != digest:
        raise Damaged("digest")
    return fields, block, at + last + 4


def _member_records(file: _File, start: int) -> Iterator[dict]:
    """The sound records of the gzip member at ``start``; raises :class:`Damaged` if the member itself isn't sound.

    A record is given out once another follows it or the member has passed its checksum.
    """
    member, at, waiting, fault = _Member(file, start), 0, None, "header"
    while member.read(at, 1):
        try:
            fields, block, end = _record(member, at)
        except Damaged as error:
            if member.damage:
                break
            fault, end = str(error), member.find(_LINE, at + 1)
            if end is None:
                end = member.start + len(member.held)
            found = {"damage": f"{fault}, {end - at} bytes inside the member"}
        else:
            found = {"fields": fields, "block": block}
        if waiting:
            yield {"offset": start, "length": 0} | waiting
        waiting, at = found, end
    if member.damage:
        raise Damaged(member.damage)
    if waiting is None:
        raise Damaged(fault)
    yield {"offset": start, "length": member.end - start} | waiting


def salvage(file) -> Iterator[dict]:
    """Every sound record of an archive, and every gap: ``offset, length`` and ``fields, block`` or ``damage``.

    A gzip member may hold one record or many.  All of them have the member's
    offset, and its bytes count for the last of them, so that lengths add up to
    the file's.  If a member breaks off, its records before that place are still
    given, but for the last of them, and the gap starts at the member.
    """
    source = _File(file)
    at, gap, damage = 0, None, ""
    while at < source.size:
        start = source.read(at, len(_VERSION))
        end = at
        try:
            if start.startswith(_GZIP):
                records = _member_records(source, at)
            elif start == _VERSION:
                fields, block, end = _record(source, at)
                records = [{"offset": at, "length": end - at, "fields": fields, "block": block}]
            else:
                raise Damaged("header")
            for found in records:
                if gap is not None:
                    yield {"offset": gap, "length": at - gap, "damage": damage}
                    gap = None
                yield found
                end = at + found["length"]
        except Damaged as error:
            if gap is None:
                gap, damage = at, str(error)
            end = source.find(_MEMBER, at + 1)
        at = source.size if end is None else end
    if gap is not None:
        yield {"offset": gap, "length": source.size - gap, "damage": damage}


_RECORD = (
    "file string, offset long, length long, damage string, record_type string, page_id long, refers_to long, "
    "url string, payload_bytes long, payload_digest string"
)


def _row(name: str, found: dict, with_payload: bool) -> dict:
    row = {"file": name, "offset": found["offset"], "length": found["length"], "damage": found.get("damage")}
    if "fields" not in found:
        return row
    fields = found["fields"]
    head, _, payload = found["block"].partition(b"\r\n\r\n")
    row |= {"record_type": fields["warc-type"], "url": fields.get("warc-target-uri")}
    for column, field in (("page_id", "warc-record-id"), ("refers_to", "warc-refers-to")):
        row[column] = page_of(fields[field]) if field in fields else None
    if fields["warc-type"] == "revisit":
        size = _fields(head).get("content-length", "")
        row |= {"payload_bytes": int(size) if size.isdigit() else None}
        row |= {"payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2]}
    else:
        row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
        row |= {"payload": payload} if with_payload else {}
    return row


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Records and gaps of the archives named in column ``file``; a gap's row has its ``damage`` set.

    A revisit's size and digest are those of the page it stands for.
    """
    schema = _RECORD + ", payload binary" * with_payload
    names = [x.split()[0] for x in schema.split(", ")]

    def read(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, path = fs.FileSystem.from_uri(name)
                rows, size = [], 0
                with system.open_input_file(path) as file:
                    for found in salvage(file):
                        rows.append(_row(name, found, with_payload))
                        size += len(found.get("block", b"")) * with_payload + 500
                        if size > 8 * _CHUNK:
                            yield _batch(rows, names)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    parts = shuffle_partitions(archives.sparkSession)
    return archives.select("file").repartitionByRange(parts, "file").mapInArrow(read, schema)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"offset": pa.int64(), "length": pa.int64(), "page_id": pa.int64(), "refers_to": pa.int64()}
    kinds |= {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.record_batch({n: pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive returns it: payload size and digest, and whether it was stored or refers to a copy.

    What was read is kept as table ``archive-records`` of the shared folder; its
    rows with ``damage`` are the gaps of damaged archives, whose pages are missing here.
    """
    records = written(read_archives(write_archives(read_table(spark, tables_dir, "pages"))), "archive-records")
    return records.where("damage is null").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
