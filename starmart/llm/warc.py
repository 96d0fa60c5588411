"""Read and write WARC files (ISO 28500) on any file system using Spark's built-in readers and writers.

Each record is a row with two binary columns: ``head``, the raw bytes of the WARC header and any HTTP header,
and ``payload``, the bytes that follow.
"""

from __future__ import annotations

import gzip
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tasks import apply_arrow_udf, prepare_executors
from starmart.sources.folders import Folder

# A blank line terminates both headers and records, so Spark can use it as the line separator.
_BLANK_LINE = "\r\n\r\n"
_SEPARATOR = _BLANK_LINE.encode()

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length[ \t]*:[ \t]*(\d+)", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type[ \t]*:[ \t]*application/http", re.IGNORECASE
)

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 * 2**20


def build_record_header(
    fields: Mapping[str, Column], http_header: Column, payload_length: Column
) -> Column:
    """Build a record's ``head`` from WARC fields and an HTTP header, omitting null fields."""
    http_header = F.concat(http_header, F.lit(_BLANK_LINE))
    fields = {
        **fields,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + payload_length,
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_BLANK_LINE), http_header
    ).cast("binary")


def warc_field(name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, returning null if it is missing or empty."""
    header = F.substring_index(F.col("head").cast("string"), _BLANK_LINE, 1)
    return F.nullif(
        F.trim(F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:([^\r\n]*)", 1)),
        F.lit(""),
    )


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest of ``payload`` in upper-case Base32, the format WARC tools expect."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.concat_ws(
        "", F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0"))
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write each partition of ``records`` as one ``.warc.gz`` file in the new folder ``path``.

    Each record is a separate gzip member so that replay tools can seek to it. Files go through Spark's commit
    protocol, so task retries do not produce duplicate records.
    """
    spark = records.sparkSession
    members = apply_arrow_udf(
        spark, _gzip_records, F.concat("head", "payload", F.lit(_SEPARATOR)), "binary"
    )
    records.select(members.cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    folder = Folder(spark, path)
    for name in folder.names_after("part-"):
        (folder / f"part-{name}").move_to(
            folder / f"part-{name.removesuffix('.txt')}.warc.gz"
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` as rows of ``archive``, ``position`` (zero-based), ``head`` and ``payload``.

    ``.gz`` files are streamed, whether compressed per file or per record, so a task holds only a few records in
    memory. Other files are loaded whole. A corrupt or truncated record fails the job.
    """
    prepare_executors(spark)
    compressed = spark.read.text(path, lineSep=_BLANK_LINE, pathGlobFilter="*.gz")
    uncompressed = spark.read.text(path, wholetext=True).filter(
        "NOT endswith(_metadata.file_name, '.gz')"
    )
    chunks = compressed.selectExpr(
        "_metadata.file_path", "binary(value)", "false"
    ).union(uncompressed.selectExpr("_metadata.file_path", "binary(value)", "true"))
    return chunks.mapInArrow(
        _read_partition, "archive string, position bigint, head binary, payload binary"
    )


def _gzip_records(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size. If nonzero (from 16 MB), an empty member is added.
    """
    members = (
        gzip.compress(record, compresslevel=6, mtime=0)
        for record in records.to_pylist()
    )
    zero_terminated = (
        member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)
        for member in members
    )
    return pa.array([member[:-1] for member in zero_terminated], pa.binary())


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer, buffered_bytes = [], 0
    for archive, chunks in itertools.groupby(rows, lambda row: row[0]):
        segments = (
            segment
            for _, chunk, is_whole_file in chunks
            for segment in (chunk.split(_SEPARATOR) if is_whole_file else [chunk])
        )
        for position, (head, payload) in enumerate(_parse_records(segments, archive)):
            buffer.append((archive, position, head, payload))
            buffered_bytes += len(head) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), _RECORD_SCHEMA)


def _parse_records(
    segments: Iterable[bytes], archive: str
) -> Iterator[tuple[bytes, bytes]]:
    """Parse a file's blank-line-delimited segments and yield (head, payload) for each record.

    Content may itself contain blank lines, so Content-Length determines where it ends. If it ends with a line break,
    the separator matches early and the leftover bytes precede the next header.
    """
    segments = iter(segments)
    for segment in segments:
        if not (header := segment.lstrip(b"\r\n")):
            continue
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"{archive} has no WARC header where one is due: {header[:40]!r}"
            )
        length, block = int(length_match[1]), bytearray()
        while len(block) < length + len(b"\r\n"):
            if (next_segment := next(segments, None)) is None:
                raise ValueError(f"{archive} ends inside a record")
            block += next_segment + _SEPARATOR
        if not _SEPARATOR.startswith(block[length:]):
            raise ValueError(
                f"{archive} has a record that does not end where its length says"
            )
        payload_start = 0
        if _HTTP_CONTENT_TYPE_PATTERN.search(header):
            separator_index = block.find(_SEPARATOR, 0, length)
            payload_start = (
                length if separator_index < 0 else separator_index + len(_SEPARATOR)
            )
        yield header + _SEPARATOR + block[:payload_start], bytes(
            block[payload_start:length]
        )
