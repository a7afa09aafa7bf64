"""Conversion of legacy ARC web archives to WARC, with repeated payloads stored once.

An ARC file opens with a version block, which says how the header lines of its records are laid out; each header line
ends with the record's length. From these the converter makes WARC records: identifiers from a record's place in its
file, so that a repeated task writes the same ones, timestamps, types by the kind of capture, and digests. Of equal
payloads one record keeps the content; the others become revisits that point to it.

Archives are read as whole files, which by convention are about 100 MB, and written through Spark, so both may lie in
any store that Spark reaches. Every WARC record is a gzip member of its own.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigpulse.session import materialize_table, small_side

# Header lines by the version that the version block names.
_START = rb"(?P<url>\S.*) (?P<ip>[0-9A-Fa-f.:]+) (?P<date>\d{8,17}) (?P<kind>.*?) "
HEADERS = {
    1: re.compile(_START + rb"(?P<length>\d+)\s*$"),
    2: re.compile(_START + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file>\S+) (?P<length>\d+)\s*$"),
}
_HEADER_END = re.compile(rb"\r?\n\r?\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's text writer puts a separator after each value; a gzip member without content leaves the archive as it is.
_NO_CONTENT = gzip.compress(b"", mtime=0)
FAST = 1  # gzip level

_RECORD = {
    "record_id": pa.string(),
    "kind": pa.string(),
    "url": pa.string(),
    "ip": pa.string(),
    "date": pa.string(),
    "content_type": pa.string(),
    "http_header": pa.string(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}
_RECORD_COLUMNS = ", ".join(f"{n} {'binary' if t == pa.binary() else 'string'}" for n, t in _RECORD.items())
BATCH_BYTES = 16 << 20


def _opened(content: bytes) -> BinaryIO:
    plain = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=plain)) if content[:2] == b"\x1f\x8b" else plain


def _digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _timestamp(digits: str, default: str) -> str:
    """Of 8 to 17 digits, year first; ``default`` where they name no time."""
    try:
        return datetime.strptime(digits[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return default


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, gzipped or not, with what WARC needs of them.

    Lines that stand where a header is due but don't read as one are passed over, so a wrong length costs only the
    records it covers. A record cut short by the file's end holds what is there.
    """
    stream, version, opened = _opened(content), 1, "1970-01-01T00:00:00Z"
    number = 0
    while line := stream.readline():
        if not (found := HEADERS[version].match(line) or HEADERS[1].match(line)):
            continue
        head = {k: v.decode("utf-8", "replace") for k, v in found.groupdict().items()}
        block = stream.read(int(head["length"]))
        url, kind, http, payload = head["url"], "resource", "", block
        date = _timestamp(head["date"], opened)
        if url.startswith("filedesc:"):
            kind, opened = "warcinfo", date
            version = 2 if block[:1] == b"2" else 1
        elif block.startswith(b"HTTP/"):
            end = _HEADER_END.search(block)
            cut = end.end() if end else len(block)
            kind, http, payload = "response", block[:cut].decode("latin-1"), block[cut:]
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}>",
            "kind": kind,
            "url": url,
            "ip": head["ip"],
            "date": date,
            "content_type": head["kind"],
            "http_header": http,
            "payload_digest": _digest(payload),
            "payload": payload,
        }
        number += 1


def _in_batches(records: Iterator[dict], types: dict[str, pa.DataType], size_of: str) -> Iterator[pa.RecordBatch]:
    schema, held, size = pa.schema(types), [], 0
    for record in records:
        held.append(record)
        size += len(record[size_of] or b"")
        if size >= BATCH_BYTES or len(held) >= 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch["path"][row].as_py(), batch["content"][row].as_py()


def _parsed_arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _in_batches((r for path, data in _files(batches) for r in arc_records(path, data)), _RECORD, "payload")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, kind, url, ip, date, content_type, http_header, payload_digest, payload`` of every record.

    ``path`` names ARC files or their folder. ``kind`` is the WARC type: response for HTTP captures, warcinfo for
    version blocks, resource for all else. ``http_header`` includes the blank line at its end.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parsed_arcs, _RECORD_COLUMNS)


def warc_record(r: dict) -> bytes:
    """One WARC record. With ``first_id`` it is a revisit of that record, and has the HTTP header as its only content."""
    revisit = r["first_id"] is not None
    http = r["http_header"].encode("latin-1")
    block = http if revisit else http + r["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else r["kind"],
        "WARC-Record-ID": r["record_id"],
        "WARC-Date": r["date"],
        "WARC-Target-URI": None if r["kind"] == "warcinfo" else r["url"],
        "WARC-Filename": r["url"].removeprefix("filedesc://") if r["kind"] == "warcinfo" else None,
        "WARC-IP-Address": None if r["ip"] == "0.0.0.0" else r["ip"],
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": r["first_id"],
        "WARC-Refers-To-Target-URI": r["first_url"],
        "WARC-Refers-To-Date": r["first_date"],
        "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response" if r["kind"] == "response" else r["content_type"],
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(FAST, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"member": pa.array([gzip_member(warc_record(r)) for r in batch.to_pylist()], pa.binary())})


def write_members(members: DataFrame, path: str) -> None:
    """Write the gzip members in the only column of a table to files in a new folder, one after another."""
    (
        members.select(F.col(members.columns[0]).cast("string"))
        .write.option("compression", "none")
        .option("encoding", "ISO-8859-1")
        .option("lineSep", _NO_CONTENT.decode("latin-1"))
        .text(path)
    )


def convert_archives(
    spark: SparkSession, arc_path: str, warc_path: str, keep: Column | None = None, min_payload_bytes: int = 0
) -> None:
    """Write every record of the ARC files in ``arc_path`` to WARC files in the new folder ``warc_path``.

    Of HTTP captures with equal payloads of at least ``min_payload_bytes``, the one for which ``keep`` is largest stays
    a response, and the others revisit it. ``keep`` is a column over those of :func:`read_arc`; without one, the
    earliest capture stays. Ties go to the largest record id. An output file holds about what one task reads.
    """
    records = read_arc(spark, arc_path)
    rank = F.struct(keep if keep is not None else -F.unix_timestamp(F.to_timestamp("date")), "record_id")
    first = F.struct("record_id", "url", "date")
    payloads = (
        records.where((F.col("kind") == "response") & (F.length("payload") >= min_payload_bytes))
        .groupBy("payload_digest")
        .agg(F.max_by(first, rank).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    repeated = materialize_table(
        payloads.select(
            F.col("payload_digest").alias("digest"),
            F.col("first.record_id").alias("first_id"),
            F.col("first.url").alias("first_url"),
            F.col("first.date").alias("first_date"),
        ),
        "payloads",
    )
    again = (
        (F.col("kind") == "response")
        & (F.length("payload") >= min_payload_bytes)
        & (F.col("payload_digest") == F.col("digest"))
        & (F.col("record_id") != F.col("first_id"))
    )
    converted = records.join(small_side(repeated), again, "left").drop("digest")
    write_members(converted.mapInArrow(_members, "member binary"), warc_path)


_WARC = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "url": pa.string(),
    "date": pa.string(),
    "refers_to": pa.string(),
    "payload_digest": pa.string(),
    "http_header": pa.string(),
    "payload": pa.binary(),
}


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, gzipped or not."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        http, payload = "", block
        if fields.get("content-type", "").startswith("application/http"):
            end = _HEADER_END.search(block)
            cut = end.end() if end else len(block)
            http, payload = block[:cut].decode("latin-1"), block[cut:]
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "http_header": http,
            "payload": None if fields.get("warc-type") == "revisit" else payload,
        }


def _parsed_warcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _in_batches((r for _, data in _files(batches) for r in warc_records(data)), _WARC, "payload")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, record_type, url, date, refers_to, payload_digest, http_header, payload`` of every WARC record.

    A revisit's payload is NULL; its ``refers_to`` is the ``record_id`` of the record that has it.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    columns = ", ".join(f"{n} {'binary' if t == pa.binary() else 'string'}" for n, t in _WARC.items())
    return files.mapInArrow(_parsed_warcs, columns)
