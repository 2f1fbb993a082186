"""Converts legacy ARC web archives to WARC, and reads WARC records.

An ARC file begins with a version block that names the fields of its record
headers: five in version 1, ten in version 2. Records are cut out by their
declared lengths. The converter makes up what WARC asks for beyond that: record
identifiers, ISO timestamps, record types and digests. Of records with the same
payload one is kept whole; the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records of one written file at most; files are read as a whole.
FILE_RECORDS = 5000
_BATCH_BYTES = 8 << 20

_ARC_FIELDS = {"1": ("url", "ip", "date", "type", "length"), "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length")}


def payload_digest(payload: bytes) -> str:
    """Bare base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its empty line, and payload; blocks without a header are all payload."""
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if block[:5] == b"HTTP/" and end > 3 else (b"", block)


def arc_records(content: bytes) -> Iterator[dict]:
    """Records of an ARC file, plain or gzipped, without its version block."""
    file, fields = _opened(content), _ARC_FIELDS["1"]
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        block = file.read(int(values[-1]))
        if values[0].startswith("filedesc:"):
            fields = _ARC_FIELDS[block[:1].decode()]
            continue
        head, payload = _http_parts(block)
        yield dict(zip(fields, values, strict=True)) | {"head": head, "payload": payload}


def warc_records(content: bytes) -> Iterator[dict]:
    """Headers (lower-case names), HTTP header and payload of the records of a WARC file."""
    file = _opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        head, payload = _http_parts(file.read(int(headers["content-length"])))
        yield {"headers": headers, "head": head, "payload": payload}


def _parsed(spark: SparkSession, folder: str, rows: Callable[[str, bytes], Iterator[tuple]], schema: pa.Schema, ddl: str) -> DataFrame:
    """Rows made from each file of a folder, handed on in batches of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                for row in rows(path.as_py(), content.as_py()):
                    held.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, ddl)


def _arc_table(spark: SparkSession, folder: str) -> DataFrame:
    def rows(path: str, content: bytes) -> Iterator[tuple]:
        for number, r in enumerate(arc_records(content)):
            record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{number}')}"
            yield record_id, r["url"], r["ip"], r["date"], r["head"].decode("utf-8", "replace"), payload_digest(r["payload"]), r["payload"]

    names = ("record_id", "url", "ip", "date", "head", "digest")
    schema = pa.schema([*((n, pa.string()) for n in names), ("payload", pa.binary())])
    return _parsed(spark, folder, rows, schema, ", ".join(f"{n} string" for n in names) + ", payload binary")


def _record(fields: dict[str, Column], block: Column) -> Column:
    """A WARC record without its last line feed, which the text writer adds; null fields are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields.items()]
    head = F.concat(F.lit("WARC/1.0\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit("\r\n"))
    return F.concat(head.cast("binary"), block, F.lit(b"\r\n\r")).cast("string")


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, preference: Column | None = None, min_bytes: int = 0) -> None:
    """Writes all records of the ARC files in a folder as gzipped WARC files to a new folder.

    Of records with the same payload of at least ``min_bytes`` bytes, the one with
    the greatest ``preference`` (an expression over ``url, ip, date, head``; by
    default the fetch date) stays a response, and of equals the one with the
    greatest identifier. The others become revisits without a payload.
    ``WARC-Payload-Length`` keeps the payload's size for those.
    """
    records = _arc_table(spark, arc_folder)
    rank = F.struct((F.col("date") if preference is None else preference).alias("preference"), "record_id")
    shared = (
        records.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max(rank)["record_id"].alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.col("digest").alias("shared"), "first")
    )
    refers = F.when((F.octet_length("payload") >= min_bytes) & (F.col("first") != F.col("record_id")), F.col("first"))
    rows = records.join(shared, F.col("digest") == F.col("shared"), "left").withColumn("refers", refers)
    block = F.concat(F.col("head").cast("binary"), F.when(F.col("refers").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    fields = {
        "WARC-Type": F.when(F.col("refers").isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": F.format_string("<%s>", "record_id"),
        "WARC-Date": F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Payload-Length": F.octet_length("payload"),
        "WARC-Refers-To": F.concat(F.lit("<"), "refers", F.lit(">")),
        "WARC-Profile": F.when(F.col("refers").isNotNull(), "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block"),
    }
    warc = rows.withColumn("block", block).select(_record(fields, F.col("block")).alias("value"))
    warc.write.option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(warc_folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, type, refers_to, url, date, digest, http_head, payload_bytes`` of every record of a folder's WARC files.

    The digest and size of a payload are taken from the payload itself; for
    revisits, which have none, from their headers.
    """

    def rows(path: str, content: bytes) -> Iterator[tuple]:
        for r in warc_records(content):
            h = r["headers"]
            revisit = h.get("warc-type") == "revisit"
            digest = h.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(r["payload"])
            size = h.get("warc-payload-length", "0") if revisit else str(len(r["payload"]))
            refers = h.get("warc-refers-to")
            yield h.get("warc-record-id", "").strip("<>"), h.get("warc-type"), refers and refers.strip("<>"), h.get("warc-target-uri"), h.get("warc-date"), digest, size, r["head"]

    names = ("record_id", "type", "refers_to", "url", "date", "digest", "payload_bytes")
    schema = pa.schema([*((n, pa.string()) for n in names), ("http_head", pa.binary())])
    table = _parsed(spark, folder, rows, schema, ", ".join(f"{n} string" for n in names) + ", http_head binary")
    return table.withColumn("payload_bytes", F.col("payload_bytes").cast("long")).withColumn("http_head", F.col("http_head").cast("string"))
