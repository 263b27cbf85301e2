"""Conversion of legacy ARC web archives to WARC.

ARC files begin with a version block that names the fields of their header
lines, which differ between versions; each header line ends with the length of
the record that follows.  Records are converted one to one: WARC identifiers
are derived from a record's place in its archive, dates, types and digests from
its header line and content.  Of records with equal payloads the first is
written whole and the others as revisits that refer to it.

An archive is read in one piece by one task, so archives should hold no more
than a few hundred MB; any number of them is converted in parallel.  WARC files
are written through Spark's text writer and so reach any store that Spark does;
each is compressed as a whole.

Only digests are shuffled to find equal payloads.  Payloads go from the archive
they were in to the new one, unless there are too many revisits to send to
every task.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.workspace import stored

RECORDS_PER_FILE = 10_000
CAPTURE = ("record_id string, uri string, ip string, date string, http_header binary, payload binary, "
           "payload_digest string, payload_bytes long")
RECORD = ("record_id string, record_type string, uri string, refers_to_id string, http_header binary, "
          "payload binary, payload_digest string, payload_bytes long")
_END = b"\r\n\r\n"
#: Fields of the line that begins an archive, whatever its version (in version 2 others stand among them).
_VERSION_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header, its closing blank line included, and payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, end, payload = content.partition(_END)
    return head + end, payload


def _warc_date(digits: str) -> str | None:
    """A date of 4 to 14 digits as WARC writes it; digits that make no valid date are left out from the end."""
    for length in range(14, 3, -2):
        padded = digits[:length] + "00000101000000"[len(digits[:length]):]
        parts = [padded[:4], *(padded[at:at + 2] for at in range(4, 14, 2))]
        try:
            return dt.datetime(*map(int, parts)).isoformat() + "Z"
        except ValueError:
            continue
    return None


def _header_at(data: bytes, at: int, fields: list[str], strict: bool) -> tuple[list[str], int, int] | None:
    """Fields of the record header at ``at`` and where the record's content starts and stops, if there is one.

    The content must fit in the file and end where a line ends.  Where the last
    record's end is not known (``strict``), the line must also have a URL and a date.
    """
    begin = data.find(b"\n", at) + 1
    # Only the URL may hold spaces of its own.
    values = data[at:begin].decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
    if not begin or not (values[-1].isascii() and values[-1].isdigit()):
        return None
    stop = begin + int(values[-1])
    if stop > len(data) or data[stop:stop + 1] not in (b"", b"\n", b"\r"):
        return None
    date = dict(zip(fields, values)).get("Archive-date", "")
    if len(values) < len(fields) or strict and not (":" in values[0] and date.isdigit()):
        return None
    return values, begin, stop


def parse_arc(name: str, data: bytes, skipped: list[tuple[int, int]] | None = None) -> Iterator[tuple]:
    """Captures in the ARC file ``name``, plain or gzipped, by the fields of ``CAPTURE``.

    After a damaged header or a record cut short, reading goes on at the next
    line that begins a record.  ``skipped`` gets the byte ranges passed over
    (of the unpacked file).
    """
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    fields, at, lost = _VERSION_FIELDS, 0, None
    while at < len(data):
        if lost is None and data[at:at + 1] in (b"\n", b"\r"):  # between records
            at += 1
            continue
        about = data.startswith(b"filedesc:", at)
        found = _header_at(data, at, _VERSION_FIELDS if about else fields, strict=lost is not None)
        if found is None:
            lost = at if lost is None else lost
            at = data.find(b"\n", at) + 1 or len(data)
            continue
        if lost is not None and skipped is not None:
            skipped.append((lost, at))
        values, begin, stop = found
        start, at, lost, content = at, stop, None, data[begin:stop]
        if about:  # version line, then the names of the fields
            fields = (content.decode("utf-8", "replace").split("\n") + [""])[1].split() or fields
            continue
        named = dict(zip(fields, values))
        header, payload = _split_http(content)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}"
        yield (record_id, named.get("URL"), named.get("IP-address"), _warc_date(named.get("Archive-date", "")),
               header, payload, digest, len(payload))
    if lost is not None and skipped is not None:
        skipped.append((lost, len(data)))


def parse_warc(name: str, data: bytes) -> Iterator[tuple]:
    """Response, resource and revisit records in a WARC file, by the fields of ``RECORD``."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (stop := data.find(_END, at)) >= 0:
        lines = data[at:stop].decode("utf-8", "replace").split("\r\n")
        named = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        if not named.get("content-length", "").isdigit():  # no telling where it ends: go on at the next record
            at = data.find(b"WARC/", stop)
            if at < 0:
                return
            continue
        at = stop + 4 + int(named["content-length"])
        header, payload = _split_http(data[stop + 4:at])
        at += len(_END)
        yield (named["warc-record-id"].strip("<>"), named["warc-type"], named.get("warc-target-uri"),
               named.get("warc-refers-to", "").strip("<>") or None, header, payload,
               named.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               int(named.get("payload-length", len(payload))))


def _read(spark: SparkSession, path: str, parse: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                held, size = [], 0
                for record in parse(batch["path"][row].as_py(), batch["content"][row].as_py()):
                    held.append(record)
                    size += sum(len(value) for value in record if isinstance(value, bytes))
                    if size > 4 << 20:
                        yield _batch(held)
                        held, size = [], 0
                if held:
                    yield _batch(held)

    def _batch(records: list[tuple]) -> pa.RecordBatch:
        kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
        types = [kinds[field.split()[1]] for field in schema.split(", ")]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*records), types)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures in all ARC files under ``path``."""
    return _read(spark, path, parse_arc, CAPTURE)


def damaged_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Byte ranges that :func:`read_arc` passes over because no record could be read: ``path``, ``start``, ``stop``."""
    def parse(name: str, data: bytes) -> Iterator[tuple]:
        skipped: list[tuple[int, int]] = []
        for _ in parse_arc(name, data, skipped):
            pass
        return ((name, *both) for both in skipped)

    return _read(spark, path, parse, "path string, start long, stop long")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records in all WARC files under ``path``; ``payload_bytes`` is that of the full payload."""
    return _read(spark, path, parse_warc, RECORD)


def convert(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, least_bytes: int = 0) -> None:
    """Write the captures under ``arc_path`` as WARC files to the new folder ``warc_path``.

    Of captures with equal payloads of at least ``least_bytes``, that with the
    smallest ``order`` (an expression over ``CAPTURE``; by default the date;
    NULLs last) is a response and the others are revisits.  Ties go to one of
    them, always the same.  Captures without an HTTP header become resources.
    """
    captures = read_arc(spark, arc_path)
    order = F.col("date") if order is None else order
    keys = stored(captures.select("payload_digest", "payload_bytes", F.struct(
        order.isNull().alias("last"), order.alias("order"), "record_id", "uri", "date").alias("own")), "captures")
    first = stored(keys.groupBy("payload_digest").agg(F.min("own").alias("first")), "first-captures")
    revisits = stored(
        keys.join(first, "payload_digest")
        .where((F.col("payload_bytes") >= least_bytes) & (F.col("own.record_id") != F.col("first.record_id")))
        .select("own.record_id", "first"), "revisits")
    rows = captures.join(revisits, "record_id", "left")
    revisit = F.col("first").isNotNull()
    block = F.concat("http_header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    http = F.length("http_header") > 0
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value)
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.lit("<"), "record_id", F.lit(">")),
        line("WARC-Date", "date"), line("WARC-Target-URI", "uri"), line("WARC-IP-Address", "ip"),
        F.when(http, "Content-Type: application/http; msgtype=response").otherwise("Content-Type: application/octet-stream"),
        line("WARC-Payload-Digest", F.lit("sha1:"), "payload_digest"),
        line("Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat_ws(
            "\r\n", F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
            line("WARC-Refers-To", F.lit("<"), "first.record_id", F.lit(">")),
            line("WARC-Refers-To-Target-URI", "first.uri"), line("WARC-Refers-To-Date", "first.date"))),
        line("Content-Length", F.length(block).cast("string")))
    # Records end with two line ends, which the writer puts after every row.
    record = F.concat(head.cast("binary"), F.lit(_END), block)
    (rows.select(record.cast("string").alias("value")).write
     .option("lineSep", _END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(warc_path, compression="gzip"))
