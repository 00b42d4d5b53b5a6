"""WARC 1.1 (ISO 28500) support: build and parse headers, and read and write files.

In this module, a record's *header* is everything before its payload: the WARC fields and, for HTTP
records, the HTTP headers. These vary between captures even when the payload is identical.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring,
    substring_index,
    when,
)

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields (allowed by the standard) that hold IDs from the pages table.
PAGE_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_FIELD = "WARC-Refers-To-Page-ID"

_BATCH_BYTES = 8 << 20
_GZIP_MAGIC = b"\x1f\x8b"


def capture_header(
    page: Column, original: Column, digest: Column, size: Column, captured_at: datetime
) -> Column:
    """Build a response header, or a revisit header referring to ``original`` if it is not null.

    ``page`` and ``original`` are structs of ``page_id`` and ``url``. ``digest`` and ``size``
    describe the payload.
    """
    is_revisit = original.isNotNull()
    date = lit(captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page),
        PAGE_FIELD: page["page_id"],
        "WARC-Payload-Digest": concat(lit("sha256:"), lower(F.hex(digest))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original, digest, date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, _uri(original)),
        "WARC-Refers-To-Date": when(is_revisit, date),
        ORIGINAL_PAGE_FIELD: original["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + when(is_revisit, 0).otherwise(size),
    }
    return concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if it is missing or empty."""
    fields = substring_index(col("header").cast("string"), "\r\n\r\n", 1)
    return nullif(regexp_extract(fields, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def write_files(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, one WARC file per partition."""
    # The text writer passes bytes through unchanged and appends the separator to each row.
    unterminated = substring("record", 1, length("record") - len(RECORD_END)).cast(
        "string"
    )
    records.select(unterminated).write.text(
        output_dir, compression, lineSep=RECORD_END.decode()
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of each record from plain or gzipped WARC files.

    A task holds one raw file (at most 2 GB) in memory and decompresses it record by record. A
    malformed or truncated record fails the job with an error naming the file.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_record_batches, "header binary, payload binary")


def split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Parse the bytes of a WARC file and yield each record's header and payload."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with a WARC version")
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record is cut off or has a wrong Content-Length")
        is_http = re.search(rb"(?i)\nContent-Type:[ \t]*application/http", header)
        http_end = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        yield header + block[:http_end], block[http_end:]


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for header, payload in split_records(content.as_py()):
                    records.append({"header": header, "payload": payload})
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records)
                        records, buffered_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile) as error:
                raise ValueError(f"{path}: {error}") from error
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header as the start line, one line per non-null field, and a blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _uri(page: Column) -> Column:
    escaped_url = replace(
        replace(page["url"], lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    return when(page["url"] != "", escaped_url).otherwise("about:blank")


def _record_id(page: Column, digest: Column, date: Column) -> Column:
    """Build a name-based UUID, so task retries produce the same record ID."""
    name = concat_ws(
        " ", page["page_id"].cast("string"), _uri(page), F.hex(digest), date
    )
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")
