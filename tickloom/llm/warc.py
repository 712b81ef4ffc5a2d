"""Read WARC web archives (ISO 28500) into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    instr,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    startswith,
    struct,
    substr,
    substring_index,
    timestamp_add,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
)

_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})\s")
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = "\r\n\r\n"
_BATCH_BYTES = 8 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives under `path` into rows of `file` and raw `record`.

    A task holds one compressed file in memory and decompresses it as a stream. For a corrupt or
    truncated file, the valid records are followed by one row whose `record` is null.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for records in _batch_records(_iter_records(content.as_py())):
                    columns = pa.repeat(file_path, len(records)), pa.array(
                        records, pa.binary()
                    )
                    yield pa.record_batch(list(columns), ["file", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, "file string, record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each raw `record` using built-in functions. Other columns are ignored.

    Returns `record_id`, `record_type`, `url`, `date` (UTC), `profile`, `payload_digest`, `etag` and
    `truncated` from the WARC headers, and `status`, `headers` (names and values, in order) and
    `payload` from the HTTP response. Missing or malformed fields are null. Duplicate records have
    the same `fingerprint`.
    """

    def extract_field(name: str) -> Column:
        value = regexp_extract("fields", rf"\r\n(?i:WARC-{name}):[ \t]*([^\r\n]*)", 1)
        return nullif(rtrim(value), lit(""))

    is_http = startswith("block", lit(b"HTTP/"))
    header_lines = regexp_extract_all("http", lit(r"\r\n([^:\r\n]+:[^\r\n]*)"))
    timestamp = try_to_timestamp(
        extract_field("Date"), lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")
    )
    return (
        records.select(col("record").cast("binary"))
        .select(
            "record", _head("record").alias("fields"), _body("record").alias("block")
        )
        .select(
            md5("record").alias("fingerprint"),
            "fields",
            when(is_http, _head("block")).alias("http"),
            when(is_http, _body("block")).otherwise(col("block")).alias("payload"),
        )
        .select(
            extract_field("Record-ID").alias("record_id"),
            lower(extract_field("Type")).alias("record_type"),
            btrim(extract_field("Target-URI"), lit("<>")).alias("url"),
            _as_utc(timestamp).alias("date"),
            extract_field("Profile").alias("profile"),
            extract_field("Payload-Digest").alias("payload_digest"),
            extract_field("Etag").alias("etag"),
            extract_field("Truncated").isNotNull().alias("truncated"),
            regexp_extract("http", r"^\S+ (\d{3})", 1).try_cast("int").alias("status"),
            transform(header_lines, _parse_header).alias("headers"),
            "payload",
            "fingerprint",
        )
    )


def header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first header with the given lower-case name, or null."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _raw_head(message_col: str) -> Column:
    return substring_index(col(message_col).cast("string"), _BLANK_LINE, 1)


def _head(message_col: str) -> Column:
    """Extract the header section before the first blank line, unfolding continuation lines."""
    return regexp_replace(make_valid_utf8(_raw_head(message_col)), r"\r\n[ \t]+", " ")


def _body(message_col: str) -> Column:
    return substr(
        message_col, octet_length(_raw_head(message_col)) + len(_BLANK_LINE) + 1
    )


def _parse_header(line: Column) -> Column:
    name = substring_index(line, ":", 1)
    value = substr(line, instr(line, ":") + 1)
    return struct(lower(name).alias("name"), btrim(value, lit(" \t")).alias("value"))


def _as_utc(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC `timestamp_ntz`, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in filter(bytes.strip, stream):
            header = [line]
            while header[-1].strip():
                header.append(stream.readline())
            length_match = _CONTENT_LENGTH.search(header := b"".join(header))
            if not (header.startswith(b"WARC/") and length_match):
                raise EOFError
            if len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
                raise EOFError
            yield header + block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record or b"")) >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
