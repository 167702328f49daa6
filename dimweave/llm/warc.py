"""Web archives in WARC format: writing pages, and reading archives of any size back.

Records longer than a segment are split: the first segment keeps the record's
type, later ones are ``continuation`` records that name its ID, their number and,
on the last, the total length. Reading groups segments by that ID, orders them by
number and checks their length before it decodes the HTTP response inside.

Archives are plain text files to Spark, one record per line whose separator is the
version mark. Large files are therefore read by many tasks. The writer cuts the
mark with a chunk border wherever a page contains it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from base64 import b32decode, b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimweave.workspace import materialize

VERSION = "1.1"
#: Longest record block before it is split; also the most that a scan holds as one row of an archive written here.
SEGMENT_BYTES = 8 << 10
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
CHUNK_BYTES = 4 << 10
#: Bytes of records that a task gathers before it hands them on.
BATCH_BYTES = 4 << 20

_LINE = "\r\n"
_RECORD_ID = "<urn:dimweave:record:%s>"
_PARSED = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("content_type", pa.string()), ("digest", pa.string()), ("origin", pa.string()), ("number", pa.int64()),
    ("total", pa.int64()), ("block", pa.binary()),
])
_READ = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``BATCH_BYTES``, measured by the bytes in column ``size_of``."""
    held, size = [], 0

    def packed():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    for row in rows:
        held.append(row)
        size += len(row[size_of] or b"") + 200
        if size > BATCH_BYTES:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


# Writing ---------------------------------------------------------------------------


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing, with no version mark in one piece."""
    cuts = {*range(0, len(payload), size), len(payload), *(m.end() for m in re.finditer(rb"WARC(?=/)", payload))}
    places = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (end - start, payload[start:end]) for start, end in zip(places, places[1:])]
    return b"".join([*parts, b"0\r\n\r\n"])


def _record(fields: dict, block: bytes) -> bytes:
    lines = [f"WARC/{VERSION}", *(f"{name}: {value}" for name, value in fields.items()), f"Content-Length: {len(block)}"]
    return _LINE.join([*lines, "", ""]).encode() + block


def _segments(name: str, url: str | None, payload: bytes, first: str | None, date: str, size: int) -> Iterator[bytes]:
    """The records that hold one page: a reference to the ``first`` page with its payload, or the response in segments."""
    record_id = _RECORD_ID % name
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        # Without its own address a page is known by its record.
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else record_id[1:-1],
        "WARC-Payload-Digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        fields |= {
            "WARC-Refers-To": _RECORD_ID % first,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
        yield _record(fields, f"{head}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= size:
        yield _record(fields, block)
        return
    for number, start in enumerate(range(0, len(block), size), 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _RECORD_ID % f"{name}:{number}",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": record_id,
            }
        if start + size >= len(block):
            fields["WARC-Segment-Total-Length"] = len(block)
        yield _record(fields | {"WARC-Segment-Number": number}, block[start : start + size])


def write_warc(
    pages: DataFrame,
    path: str,
    captured: dt.datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    revisit_bytes: int = REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per page as WARC files in a new folder.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    largest ID is stored; the others become ``revisit`` records that refer to it.
    A null payload counts as empty. ``captured`` is the time to record, now if not
    given. IDs name the records, so they must be distinct; a page without one gets
    a random name.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    named = pages.select(
        F.coalesce(F.col(id_column).cast("string"), F.uuid()).alias("name"),
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        payload.alias("payload"),
        F.when(F.length(payload) >= revisit_bytes, F.sha2(payload, 256)).alias("same"),
    )
    repeated = named.where("same IS NOT NULL").groupBy("same").agg(F.max("id").alias("stored"), F.count("*").alias("n"))
    # Written first, so that Spark knows its size: if it is small, no page is shuffled for the join.
    repeated = materialize(repeated.where("n > 1").drop("n"), "repeated-payloads")
    placed = named.join(repeated, "same", "left")
    first = F.when(~F.col("stored").eqNullSafe(F.col("id")), F.col("stored").cast("string"))

    def write(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _batches(((record,) for row in rows for record in _segments(*row, date, segment_bytes)), schema, 0)

    schema = pa.schema([("record", pa.binary())])
    records = placed.select("name", "url", "payload", first.alias("first")).mapInArrow(write, from_arrow_schema(schema))
    # Each record ends with two line ends, which is what the text writer puts after a row.
    records.select(F.col("record").cast("string")).write.mode("errorifexists").option("lineSep", _LINE * 2).text(path)


# Reading ---------------------------------------------------------------------------


def _parsed(pieces: Iterator[bytes], mark: bytes) -> Iterator[tuple]:
    """The records in pieces of an archive that were separated at version marks."""
    held = b""
    for piece in pieces:
        held = held + mark + piece if held else piece
        head, found, rest = held.partition(b"\r\n\r\n")
        fields = {}
        for line in re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split(_LINE):
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        if not found:
            held = b""  # what stands before an archive's first record
            continue
        if len(rest) < int(fields.get("content-length", 0)):
            continue  # the record holds a version mark itself, so it goes on in the next piece
        held = b""
        number = fields.get("warc-segment-number")
        record_id = fields.get("warc-record-id")
        yield (
            record_id,
            fields.get("warc-type"),
            fields.get("warc-target-uri"),
            fields.get("warc-refers-to"),
            fields.get("content-type"),
            fields.get("warc-payload-digest"),
            fields.get("warc-segment-origin-id", record_id) if number else None,
            int(number) if number else None,
            int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
            rest[: int(fields.get("content-length", 0))],
        )
    if held:
        raise ValueError(
            "a record with a version mark inside it spans two splits of its file; compress the archive, "
            "as compressed files are not split, or raise spark.sql.files.maxPartitionBytes"
        )


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(_LINE.encode(), at)
        size = int(body[at:end].partition(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[end + 2 : at])
        at += 2


def _http_payload(block: bytes) -> tuple[bytes, int]:
    """The payload of an HTTP response, and its length as the headers state it."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", head.decode("latin-1").lower()))
    if "chunked" in fields.get("transfer-encoding", ""):
        try:
            body = unchunked(body)
        except ValueError:
            pass  # some crawlers store the decoded body under its old headers
    length = fields.get("content-length", "")
    return body, int(length) if length.isdecimal() else len(body)


def _hex_digest(field: str | None) -> str | None:
    """A payload digest field, which holds SHA-1 in base 32 or 16, as lower-case hex digits."""
    value = (field or "").rpartition(":")[2]
    return b32decode(value.upper()).hex() if len(value) == 32 else value.lower() or None


def _whole(record_id, record_type, target_uri, refers_to, content_type, digest, segments) -> tuple:
    """One record from its segments ``(number, total, block)`` in order."""
    parts = {number: block for number, _, block in segments}
    block = b"".join(parts.values())
    totals = {total for _, total, _ in segments if total is not None}
    intact = list(parts) == [*range(1, len(parts) + 1)] and totals == {len(block)}
    payload, stated = _http_payload(block) if (content_type or "").startswith("application/http") else (block, len(block))
    digest = _hex_digest(digest)
    if record_type == "revisit":
        return record_id, record_type, target_uri, refers_to, None, stated, digest, intact
    found = hashlib.sha1(payload).hexdigest()
    return record_id, record_type, target_uri, refers_to, payload, len(payload), found, intact and digest in (None, found)


def read_warc(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """Read the records of all archives under ``path``, plain or gzipped, with segments joined.

    ``payload`` is the body of the HTTP response after transfer decoding, or the
    block of any other record. For revisits it is null, and ``payload_bytes`` and
    ``payload_digest`` (SHA-1, hex) are those the record states. ``intact`` is false
    if segments are missing, or their length or digest is not the stated one. A
    segment that is stored twice counts once.
    """
    mark = f"WARC/{version}{_LINE}"
    lines = spark.read.option("lineSep", mark).text(path).select(F.col("value").cast("binary"))

    def records(segmented: bool) -> DataFrame:
        def parse(batches):
            pieces = (piece.as_py() for batch in batches for piece in batch.column(0))
            wanted = (row for row in _parsed(pieces, mark.encode()) if (row[7] is not None) == segmented)
            yield from _batches(wanted, _PARSED, 9)

        return lines.mapInArrow(parse, from_arrow_schema(_PARSED))

    about = ["record_id", "record_type", "target_uri", "refers_to", "content_type", "digest"]
    single = F.array(F.struct(F.lit(1).cast("long").alias("number"), F.length("block").cast("long").alias("total"), "block"))
    wholes = records(False).select(*about, single.alias("segments"))
    # Only split records are shuffled. A group holds one record, which its page had to fit in memory as well.
    joined = records(True).groupBy("origin").agg(
        F.min(F.when(F.col("number") == 1, F.struct(*about))).alias("about"),
        F.array_sort(F.collect_list(F.struct("number", "total", "block"))).alias("segments"),
    )
    joined = joined.select(F.coalesce("about.record_id", "origin").alias("record_id"), *(f"about.{c}" for c in about[1:]), "segments")

    def assemble(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                *fields, segments = (column[at].as_py() for column in batch.columns)
                yield _whole(*fields, [tuple(segment.values()) for segment in segments])

    decode = lambda batches: _batches(assemble(batches), _READ, 4)
    return wholes.union(joined).mapInArrow(decode, from_arrow_schema(_READ))
