"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC archive starts with a version block that names the fields of its header
lines: five in version 1, ten in version 2. Each record has such a line and then as many
bytes as it declares. The converter gives every record what WARC asks for: an
identifier made from its place and content, an ISO timestamp, a type and a payload
digest. Payloads that repeat are stored once; later captures become ``revisit``
records that refer to the first.

Archives are handled as ``binaryFile`` rows, so any store that Spark reads will do,
and written by Spark's text writer, which leaves bytes as they are. Each written file is
closed once it holds ``file_bytes``, so reading one back takes that much memory and no more
than one record beyond it.

Defined results for odd input: an archive that is null or empty has no records; a record
cut off by the end of its archive is kept and marked as truncated; a line that is
no record header stops the job with its place; repeated archives give repeated
records; an empty table gives no records; columns beside ``path`` and ``content`` are
ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import work_folder

# Fields of a header line by ARC version; all but the URL are free of spaces.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}

FILE_BYTES = 16 << 20
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "application/http; msgtype=response"

# ``head`` is the HTTP header with its blank line, or empty; ``payload`` is what follows.
ARC_RECORD = (
    "record_id string, record_type string, target_uri string, date string, ip string, content_type string, "
    "head binary, payload binary, payload_bytes long, payload_digest string, truncated boolean"
)
WARC_RECORD = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "head binary, payload binary, payload_bytes long, payload_digest string"
)


def arc_records(path: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC archive as rows of :data:`ARC_RECORD`, without the version block."""
    if content.startswith(b"\x1f\x8b"):  # most archives are compressed, each record by itself
        content = gzip.decompress(content)
    at, fields, begun = 0, ARC_FIELDS[b"1"], False
    while at < len(content):
        if content[at : at + 1] in b"\r\n":  # records are parted by an empty line
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        first = not begun and line.startswith(b"filedesc://")  # later ones are captured URLs
        begun = True
        own = ARC_FIELDS[b"1" if line.count(b" ") < 9 else b"2"] if first else fields
        values = dict(zip(own, line.rsplit(b" ", len(own) - 1)))
        if end < 0 or len(values) < len(own) or not values["length"].isdigit() or not re.fullmatch(
            rb"\d{8,14}", values["date"]
        ):
            raise ValueError(f"{path}: no ARC record header at byte {at}: {line[:80]!r}")
        length = int(values["length"])
        block = content[end + 1 : end + 1 + length]
        if first:
            fields = ARC_FIELDS.get(block[:1], fields)
            at = end + 1 + length
            continue
        http = block.startswith(b"HTTP/")
        blank = re.search(rb"\r?\n\r?\n", block) if http else None
        head, payload = (
            block[: blank.end()], block[blank.end() :]
        ) if blank else (block, b"") if http else (b"", block)
        digest = hashlib.sha256(payload).hexdigest()
        d = values["date"].decode().ljust(14, "0")
        date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
        url = values["url"].decode(errors="replace")
        yield (
            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {at} {url} {date} {digest}')}",
            "response" if http else "resource",
            url,
            date,
            values["ip"].decode(errors="replace"),
            HTTP if http else values["content_type"].decode(errors="replace"),
            head,
            payload,
            len(payload),
            digest,
            len(block) < length,
        )
        at = end + 1 + length


def warc_records(path: str, content: bytes) -> Iterator[tuple]:
    """The records of one WARC archive as rows of :data:`WARC_RECORD`."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        if end < 0 or not version.startswith("WARC/") or "content-length" not in fields:
            raise ValueError(f"{path}: no WARC record header at byte {at}: {content[at : at + 80]!r}")
        block = content[end + 4 : end + 4 + int(fields["content-length"])]
        blank = re.search(rb"\r?\n\r?\n", block) if fields.get("content-type") == HTTP else None
        head, payload = (
            block[: blank.end()], block[blank.end() :]
        ) if blank else (block, b"") if fields.get("content-type") == HTTP else (b"", block)
        digest = hashlib.sha256(payload).hexdigest()
        kind, declared = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha256:")
        if kind == "revisit":
            digest = declared
        elif declared not in ("", digest):
            raise ValueError(f"{path}: the payload at byte {at} does not have its declared digest")
        yield (
            fields["warc-record-id"].strip("<>"),
            kind,
            fields.get("warc-target-uri"),
            fields["warc-date"],
            fields.get("warc-refers-to", "").strip("<>") or None,
            head,
            payload,
            len(payload),
            digest,
        )
        at = end + 4 + len(block) + 4


def _parse(archives: DataFrame, parser, schema: str, payload: bool) -> DataFrame:
    names = [field.split()[0].rstrip(":") for field in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
        types = [kinds[field.split()[1]] for field in schema.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(own), kind) for own, kind in zip(zip(*rows), types)], names
            )

        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows: list[tuple] = []
                for row in parser(path.as_py(), content.as_py() or b""):
                    rows.append(row if payload else tuple(None if n == "payload" else v for n, v in zip(names, row)))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return archives.select("path", "content").mapInArrow(parse, schema)


def read_arc(archives: DataFrame, payload: bool = True) -> DataFrame:
    """Records of ARC archives given as rows of (path, content); payloads on request."""
    return _parse(archives, arc_records, ARC_RECORD, payload)


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of the WARC archives in a folder; payloads on request, their digests always checked."""
    return _parse(spark.read.format("binaryFile").load(folder), warc_records, WARC_RECORD, payload)


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _write_files(records: DataFrame, folder: str, file_bytes: int) -> None:
    """Write the only column of ``records`` as files of about ``file_bytes``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for record in batch.column(0):
                if held and size + len(record.as_buffer()) > file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([RECORD_END.join(held)])], ["value"])
                    held, size = [], 0
                held.append(record.as_py())
                size += len(held[-1]) + len(RECORD_END)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([RECORD_END.join(held)])], ["value"])

    files = records.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    files.write.option("lineSep", RECORD_END.decode()).option("maxRecordsPerFile", 1).text(folder)


def convert(
    archives: DataFrame,
    folder: str | None = None,
    first_by: str = "date",
    revisit_bytes: int = 100,
    file_bytes: int = FILE_BYTES,
) -> str:
    """Write the records of ARC ``archives`` as WARC files and return their folder.

    Among records with equal payloads of at least ``revisit_bytes`` bytes, the one that
    comes first by the expression ``first_by`` (over the columns of :data:`ARC_RECORD`)
    keeps the payload. Repeated payloads are found by their digests; the table of
    first captures has a row for each payload that repeats, and Spark
    broadcasts it only while it is small.
    """
    spark = archives.sparkSession
    folder = folder or work_folder(spark, "warc")
    first = F.struct(F.expr(first_by).alias("by"), "record_id", "target_uri", "date")
    repeated = (
        read_arc(archives, payload=False)
        .filter(F.col("payload_bytes") >= revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min(first).alias("first"), F.count("*").alias("captures"))
        .filter("captures > 1")
        .select(
            F.col("payload_digest").alias("_digest"),
            F.col("first.record_id").alias("_id"),
            F.col("first.target_uri").alias("_uri"),
            F.col("first.date").alias("_date"),
        )
    )
    found = work_folder(spark, "repeated-payloads")
    repeated.write.parquet(found)
    records = read_arc(archives).join(
        spark.read.schema(repeated.schema).parquet(found),
        (F.col("payload_digest") == F.col("_digest")) & (F.col("payload_bytes") >= revisit_bytes),
        "left",
    )
    again = F.col("_id").isNotNull() & (F.col("_id") != F.col("record_id"))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(again, "revisit").otherwise(F.col("record_type"))),
        _line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.col("target_uri")),
        _line("WARC-IP-Address", F.col("ip")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(F.col("truncated"), "WARC-Truncated: length\r\n").otherwise(""),
        F.when(
            again,
            F.concat(
                _line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                _line("WARC-Refers-To", F.concat(F.lit("<"), "_id", F.lit(">"))),
                _line("WARC-Refers-To-Target-URI", F.col("_uri")),
                _line("WARC-Refers-To-Date", F.col("_date")),
            ),
        ).otherwise(""),
        _line("Content-Type", F.col("content_type")),
        _line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    _write_files(records.select(F.concat(header.cast("binary"), block).alias("record")), folder, file_bytes)
    return folder
