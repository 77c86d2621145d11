"""WARC archives of web pages: a deduplicating writer and a salvage reader."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.storage import stored

#: Records in one archive file. A file is read by one task.
RECORDS_PER_FILE = 10_000
#: Compressed bytes that are taken up at a time.
GZIP_STEP = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_DIGITS, BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

FIELDS = [
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
]
SCHEMA = (
    "file string, offset long, length long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of ``data`` in upper-case base 32, as archives spell it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*digits), BASE32_DIGITS, BASE32_ALPHABET)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> None:
    """Writes a record for each row of ``pages`` into WARC files in ``folder``.

    Needs ``page_id``, ``url`` and ``html``; a null ``html`` is empty and a
    null ``url`` gives no target. Of the pages with one payload of at least
    ``least_bytes`` bytes, that with the smallest ``page_id`` becomes a
    response, and the others revisit it. Blanks and control characters in a
    URL are dropped, as they would end the header line.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    large = F.octet_length("html") >= least_bytes
    copies = rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(stored(copies.where("n > 1").drop("n")), "digest", "left")
    revisit = large & (F.col("first") < F.col("page_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.format_string("\r\nWARC-Record-ID: <urn:page:%d>", "page_id"),
        F.when(revisit, F.format_string(f"\r\nWARC-Refers-To: <urn:page:%d>\r\nWARC-Profile: {PROFILE}", "first")).otherwise(""),
        F.lit(f"\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]", "")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
        F.lit("\r\n\r"),  # the writer adds the last line feed
    )
    rows.select(record).write.option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


class Record(NamedTuple):
    end: int
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int


VERSION = re.compile(rb"WARC/\d\.\d\r\n")
START = re.compile(rb"WARC/\d\.\d\r\n|\x1f\x8b\x08")
PADDING = re.compile(rb"[\r\n]*")


def _headers(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _plain_record(data: bytes, at: int) -> Record:
    """The record whose version line is at ``at``; ValueError if it fails a check."""
    if not (version := VERSION.match(data, at)):
        raise ValueError("no version line")
    if (stop := data.find(b"\r\n\r\n", version.end())) < 0:
        raise ValueError("headers without an end")
    headers = _headers(data[version.end() : stop])
    if not (size := headers.get("content-length", "")).isdecimal():
        raise ValueError("no valid length")
    begin, end = stop + 4, stop + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("no end mark after the block")
    payload, payload_bytes = data[begin:end], int(size)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = _headers(http).get("content-length", "")
        payload_bytes = int(length) if length.isdecimal() else len(payload)
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and digest.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:]:
            raise ValueError("digest differs")
    return Record(end + 4, headers, payload, payload_bytes)


def _records(data: bytes, at: int) -> tuple[int, list[tuple[str | None, Record | None]]]:
    """The end of the plain record or gzip member at ``at``, and what it holds.

    A member may hold several records, and gaps between them.
    """
    if data[at : at + 3] != b"\x1f\x8b\x08":
        record = _plain_record(data, at)
        return record.end, [(None, record)]
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            raise ValueError("member without an end")
        try:
            parts.append(member.decompress(data[at : at + GZIP_STEP]))
        except zlib.error as error:
            raise ValueError("damaged member") from error
        at += GZIP_STEP
    found = [(problem, record) for _, _, problem, record in salvage(b"".join(parts))]
    if not any(record for _, record in found):
        raise ValueError(found[0][0] if found else "empty member")
    return min(at, len(data)) - len(member.unused_data), found


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, Record | None]]:
    """Offset, length, problem and record of all that ``data`` holds, in order.

    After a failed check, the next version line or gzip member that starts a
    valid record is searched for. The bytes up to it are given as a gap, with
    the check that failed and no record. What a gzip member holds has the
    member's own offset and length.
    """
    at = PADDING.match(data).end()
    while at < len(data):
        start, problem, found = at, None, []
        while not found and at < len(data):
            try:
                end, found = _records(data, at)
            except ValueError as error:
                problem = problem or str(error)
                following = START.search(data, at + 1)
                at = following.start() if following else len(data)
        if problem:
            yield start, at - start, problem, None
        for inner, record in found:
            yield at, end - at, inner, record
        if found:
            at = PADDING.match(data, end).end()


def _row(file: str, offset: int, length: int, problem: str | None, record: Record | None) -> tuple:
    if record is None:
        return (file, offset, length, problem, *[None] * 7)
    get = record.headers.get
    digest = (get("warc-payload-digest") or "").removeprefix("sha1:") or None
    known = get("warc-type"), get("warc-record-id"), get("warc-refers-to"), get("warc-target-uri")
    return (file, offset, length, None, *known, digest, record.payload_bytes, record.payload)


def read_archives(spark: SparkSession, folder: str, batch_bytes: int = 1 << 24) -> DataFrame:
    """Every record and every damaged gap of the archives in ``folder``.

    Reads plain files and files of gzip members, whatever their names. A gap
    has ``problem`` set and no record fields: it tells which bytes of which
    file are quarantined. A revisit has an empty ``payload``, and the digest
    and length of the payload it stands for.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            arrays = [pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(FIELDS)]
            return pa.RecordBatch.from_arrays(arrays, [name for name, _ in FIELDS])

        for batch in batches:
            for k in range(batch.num_rows):
                rows, held = [], 0
                file = batch.column("path")[k].as_py()
                for found in salvage(batch.column("content")[k].as_py()):
                    rows.append(_row(file, *found))
                    held += found[1]
                    if held > batch_bytes:
                        yield packed(rows)
                        rows, held = [], 0
                yield packed(rows)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, SCHEMA)
