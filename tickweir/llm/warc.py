"""WARC 1.1 helpers for building headers, extracting fields, and reading and writing files.

A record's *head* is everything before its payload: the WARC header and the optional HTTP header,
each with its terminating blank line. A record consists of its head, its payload and ``RECORD_END``.
"""

import gzip
import io
import re
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.functions.columns import ColumnOrName, as_column, bind

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 16 << 20


def header_block(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header ending in a blank line, omitting null fields and escaping line breaks."""
    lines = []
    for name, value in fields.items():
        value = value.cast("string")
        for line_break, encoded in (("\r", "%0D"), ("\n", "%0A")):
            value = F.replace(value, F.lit(line_break), F.lit(encoded))
        lines.append(F.concat(F.lit(f"{name}: "), value))
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def get_header_field(head: ColumnOrName, name: str) -> Column:
    """Return the value of the WARC header field ``name`` (case-insensitive), or null if absent."""
    header = F.substring_index(as_column(head).cast("string"), "\r\n\r\n", 1)
    value = F.regexp_extract(header, rf"\r\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase base32, the format used in WARC files."""

    def hex_to_base32(digits: Column) -> Column:
        # Ten hexadecimal digits convert to eight base-32 digits.
        parts = [
            F.conv(F.substring(digits, start, 10), 16, 32) for start in range(1, 41, 10)
        ]
        return F.concat(*[F.lpad(part, 8, "0") for part in parts])

    conv_alphabet = string.digits + string.ascii_uppercase[:22]
    base32_alphabet = string.ascii_uppercase + "234567"
    return F.translate(
        bind(F.sha1(payload), hex_to_base32), conv_alphabet, base32_alphabet
    )


def generate_record_id(record_key: Column) -> Column:
    """Derive a name-based UUID (version 8) from a struct, so ids are stable across reruns."""
    pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(F.to_json(record_key), 256), pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to the new directory ``path``, one WARC file per partition."""
    # Spark's text writer passes bytes through and appends the line separator to each record.
    unterminated = F.substr("record", F.lit(1), F.length("record") - len(RECORD_END))
    records.select(unterminated.cast("string")).write.text(
        path, lineSep=RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``head`` and ``payload`` from the plain or gzipped WARC files at ``path``.

    A task loads one file at a time, which Spark limits to 2 GB. A malformed record fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_files, "head binary, payload binary")


def parse_records(stream: BinaryIO, file_name: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's head and payload. Only Content-Length determines where a record ends."""
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"{file_name}: no WARC record before byte {stream.tell()}")
        lines = [first_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{file_name}: wrong record length before byte {stream.tell()}"
            )
        is_http = re.search(rb"(?im)^content-type:[ \t]*application/http", header)
        payload_offset = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        yield header + block[:payload_offset], block[payload_offset:]


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek().startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            for head, payload in parse_records(stream, path.as_py()):
                buffer.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
