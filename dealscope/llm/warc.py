"""Streaming WARC reader and writer built on Spark's file systems."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    translate,
    xxhash64,
)

from dealscope.llm.batches import concat_texts, rebatch_by_bytes, run_offsets
from dealscope.llm.tables import shuffles_released
from dealscope.session import map_concurrently, pickle_module_by_value
from dealscope.sources.files import Location

pickle_module_by_value(__name__)

GZIP_LEVEL = 6
LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE)
HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)

# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (``header``, ``payload``) to a new directory, as one ``.warc.gz`` file per partition.

    Each record is a separate gzip member, as the standard recommends, so replay tools can seek to it. The directory
    appears only when all its files are complete.
    """
    spark = records.sparkSession
    target = Location(records.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    staging = target.draft()
    members = records.select(concat("header", "payload").alias("record")).mapInArrow(
        _compress, "member binary"
    )
    with shuffles_released(spark):
        members.selectExpr("CAST(member AS STRING)").write.text(
            staging.uri, compression="none", lineSep="\0"
        )
    map_concurrently(
        spark,
        lambda part: part.rename(staging / part.name.replace(".txt", ".warc.gz")),
        staging.glob("*.txt"),
    )
    staging.rename(target)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all gzipped WARC files in a directory into ``header`` and ``payload`` columns.

    ``header`` is every byte before the payload, including HTTP headers. Records are framed by Content-Length, so
    payloads may contain arbitrary bytes, and a task buffers little more than one record. A corrupt file fails the read.
    """
    lines = spark.read.text(path, lineSep=LINE_END, pathGlobFilter="*.gz").select(
        xxhash64("_metadata.file_path").alias("file"),
        concat("value", lit(LINE_END)).cast("binary").alias("line"),
    )
    return lines.mapInArrow(_parse_files, "header binary, payload binary")


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if it is missing or empty."""
    warc_fields = substring_index(col("header").cast("string"), BLANK_LINE.decode(), 1)
    return nullif(
        regexp_extract(warc_fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        lit(""),
    )


def header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block from ``first_line`` and the non-null fields, terminated by a blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))


def base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to the uppercase Base32 encoding used by WARC digests."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "record"):
        yield pa.record_batch(
            {
                "member": pa.array(
                    map(_compress_record, batch["record"].to_pylist()), pa.binary()
                )
            }
        )


def _compress_record(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of 16 MB or more, so
    an empty gzip member is appended to those.
    """
    member = gzip.compress(record + BLANK_LINE, GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        buffer = bytearray()
        for _, chunk in chunks:
            buffer += chunk
            if records := list(iter(lambda: _pop_record(buffer), None)):
                yield pa.record_batch(
                    [pa.array(part, pa.binary()) for part in zip(*records)],
                    ["header", "payload"],
                )
        if buffer.strip():
            raise ValueError(
                f"a WARC file ends inside the record {bytes(buffer[:200])!r}"
            )


def _iter_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield ``(file_id, chunk)`` pairs in order. Gzip is not splittable, so one task reads all lines of a file."""
    for batch in rebatch_by_bytes(batches, "line"):
        file_ids = batch["file"].to_numpy()
        boundaries = run_offsets(file_ids).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            yield file_ids[start], concat_texts(batch["line"][start:end])[0]


def _pop_record(buffer: bytearray) -> tuple[bytes, bytes] | None:
    """Remove and return the first record in ``buffer``, or return None if it is incomplete."""
    block_start = buffer.find(BLANK_LINE) + len(BLANK_LINE)
    if block_start < len(BLANK_LINE):
        return None
    warc_header = bytes(buffer[:block_start])
    if not warc_header.startswith(b"WARC/") or not (
        length_match := CONTENT_LENGTH.search(warc_header)
    ):
        raise ValueError(f"not the header of a WARC record: {warc_header[:200]!r}")
    block_end = block_start + int(length_match[1])
    if len(buffer) < block_end + len(BLANK_LINE):
        return None
    if not buffer.startswith(BLANK_LINE, block_end):
        raise ValueError(
            f"a WARC record is not as long as it says: {warc_header[:200]!r}"
        )
    http_end = (
        buffer.find(BLANK_LINE, block_start, block_end)
        if HTTP_CONTENT_TYPE.search(warc_header)
        else -1
    )
    payload_start = block_start if http_end < 0 else http_end + len(BLANK_LINE)
    record = bytes(buffer[:payload_start]), bytes(buffer[payload_start:block_end])
    del buffer[: block_end + len(BLANK_LINE)]
    return record
