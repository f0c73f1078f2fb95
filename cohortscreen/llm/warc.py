"""Web archives (WARC 1.1): writing pages with repeated payloads stored once, and reading damaged archives.

The reader checks every record: its header, its length, the line breaks behind it and its digests. Where a
check fails it searches for the next place at which a whole record or compressed member begins, reads on
from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"  # how a gzip member begins
STEP = 1 << 14  # compressed bytes taken at a time; a damaged member is readable up to the step before
LONGEST_HEADER = 1 << 20


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32: each five hexadecimal digits become four of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """One WARC record per page, as text without the line breaks that end it.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads of ``min_bytes`` or more,
    that with the smallest id is a response, and the others are revisits that refer to it. A null ``html``
    is an empty payload. A null ``url`` gives a record without an address; line breaks in one are escaped.
    A page without an id is a response whose name ends in nothing.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.regexp_replace("url", r"\r", "%0D"), r"\n", "%0A").alias("url"), payload.alias("payload"),
        payload_digest(payload).alias("digest"), F.octet_length(payload).alias("n_bytes"),
    )
    repeated = rows.filter(F.col("n_bytes") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")
    )
    rows = rows.join(repeated.filter("n > 1").drop("n"), "digest", "left")
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))

    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit(BREAK))
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
        line("Content-Length", F.col("n_bytes").cast("string")), F.lit(BREAK),
    )
    size = F.octet_length(answer) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        F.when(revisit, F.concat(line("WARC-Refers-To", name("first")), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit(f"Content-Type: application/http;msgtype=response{BREAK}"),
        line("Content-Length", size.cast("string")),
    )
    return rows.select(F.concat(header, F.lit(BREAK), answer, F.when(revisit, "").otherwise(F.col("payload"))).alias("record"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = 20_000, compression: str = "gzip") -> None:
    """Write pages as archive files of at most ``records_per_file`` records into the new folder ``path``.

    The text writer puts the two line breaks that end a record between its lines, so a lost task is
    simply written again. Each file is one gzip member, or plain text with ``compression="none"``.
    """
    writer = archive_records(pages, min_bytes).write.option("lineSep", 2 * BREAK).option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression=compression)


class Record(NamedTuple):
    """A record, or with a ``problem`` a gap of ``length`` unreadable bytes at ``offset``.

    Offsets count the bytes of the file; inside a gzip member, those of its unpacked content.
    """

    member: int | None
    offset: int
    length: int
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    url: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    problem: str | None = None


RECORDS = (
    "file string, member bigint, offset bigint, length bigint, record_type string, record_id string, refers_to string, "
    "url string, payload_bytes bigint, payload_digest string, payload binary, problem string"
)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_record(data: bytes, at: int, member: int | None) -> Record | str:
    """The record that begins at ``at``, or what is wrong with it."""
    if not VERSION.match(data, at):
        return "no version line"
    head = data.find(b"\r\n\r\n", at, at + LONGEST_HEADER)
    fields = {}
    for line in data[at:head].split(b"\r\n")[1:] if head >= 0 else []:
        key, colon, value = line.partition(b":")
        if not colon:
            return "bad header"
        fields[key.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = fields.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return "bad header"
    start, end = head + 4, head + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return "wrong length"
    kind, block = fields.get("warc-type"), memoryview(data)[start:end]
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"][5:] != _digest(block):
        return "wrong digest"

    n_bytes, expected, payload = len(block), fields.get("warc-payload-digest", "").removeprefix("sha1:"), block
    if fields.get("content-type", "").startswith("application/http"):
        answer = data.find(b"\r\n\r\n", start, end)
        payload = memoryview(data)[answer + 4 : end] if answer >= 0 else memoryview(b"")
        told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", data[start : max(start, answer)])
        n_bytes = int(told[1]) if kind == "revisit" and told else len(payload)
    if kind != "revisit":
        digest = _digest(payload)
        if len(expected) == 32 and expected != digest:
            return "wrong digest"
        expected = digest
    return Record(
        member, at, end + 4 - at, kind, fields.get("warc-record-id"), fields.get("warc-refers-to"),
        fields.get("warc-target-uri"), n_bytes, expected or None, None if kind == "revisit" else bytes(payload),
    )


def read_records(data: bytes, member: int | None = None) -> Iterator[Record]:
    """All whole records in ``data``, and the gaps between them."""
    at = 0
    while at < len(data):
        found = _read_record(data, at, member)
        if isinstance(found, str):
            problem, begin = found, at
            while isinstance(found, str) and at < len(data):
                following = VERSION.search(data, at + 1)
                at = following.start() if following else len(data)
                found = _read_record(data, at, member) if following else problem
            yield Record(member, begin, at - begin, problem=problem)
            if isinstance(found, str):
                return
        yield found
        at += found.length


def _unpack(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What can be unpacked of the gzip member at ``at``, where it ends, and whether it is whole."""
    unpacker, parts, end = zlib.decompressobj(31), [], at
    try:
        while end < len(data) and not unpacker.eof:
            parts.append(unpacker.decompress(data[end : end + STEP]))
            end = min(len(data), end + STEP)
    except zlib.error:
        return b"".join(parts), end, False
    return b"".join(parts), end - len(unpacker.unused_data), unpacker.eof


def read_archive(data: bytes) -> Iterator[Record]:
    """All records of an archive file, compressed or not, and its gaps.

    Of a damaged gzip member, the records before the damage are read too, and the whole member is a gap.
    """
    if not data.startswith(MEMBER) and VERSION.search(data):
        yield from read_records(data)
        return
    at = gap = 0  # the unreadable bytes before ``at`` begin at ``gap``
    while at < len(data):
        content, end, whole = _unpack(data, at) if data.startswith(MEMBER, at) else (b"", at, False)
        if whole or VERSION.match(content):
            if gap < at:
                yield Record(None, gap, at - gap, problem="damaged member")
            gap = at
            yield from read_records(content, at)
        if whole:
            at = gap = end
        else:
            following = data.find(MEMBER, at + 1)
            at = following if following >= 0 else len(data)
    if gap < at:
        yield Record(None, gap, at - gap, problem="damaged member")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archive files in ``path``, and where ``problem`` is set, the gaps.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for a revisit too, whose own
    ``payload`` is null. Empty files have no rows. A task must be able to hold a whole file.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows = []
                for record in read_archive(data):
                    rows.append((file, *(record if with_payload else record._replace(payload=None))))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=["file", *Record._fields])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["file", *Record._fields])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, RECORDS)
