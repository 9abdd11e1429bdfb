"""Read and write web archives (WARC 1.1, ISO 28500), representing each record as one binary value."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = b"\r\n\r\n"

_BATCH_BYTES = 8 << 20
_GZIP_MAGIC = b"\x1f\x8b"
# The highest zlib level without lazy matching, which is slow on prose and barely improves compression.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

Headers = list[tuple[str, str]]


def read_warc(spark: SparkSession, path: str, piecewise: bool = False) -> DataFrame:
    """Read plain or gzipped archives at ``path`` into one row per record, with ``file_path`` and ``record``.

    By default a task loads a whole archive (2 GB at most) and decompresses it record by record. A corrupt record is
    emitted truncated or empty, so the corruption can be detected downstream.

    With ``piecewise``, Spark decompresses ``*.gz`` files as it reads them, so they can be any size and a task holds
    only one batch of records in memory. Corrupt gzip data then fails the task, as with any Spark text source.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch["file_path"].to_pylist(), batch["piece"]) for batch in batches
        )
        for file_path, file_rows in groupby(rows, itemgetter(0)):
            archive = io.BufferedReader(
                _ReassembledStream(chunk.as_py() for _, chunk in file_rows)
            )
            for records in _batch_records(_split_archive(archive)):
                columns = pa.repeat(file_path, len(records)), pa.array(
                    records, pa.binary()
                )
                yield pa.record_batch(list(columns), ["file_path", "record"])

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    chunks = files.selectExpr("_metadata.file_path", "content as piece")
    if piecewise:
        # Gzip files are not splittable, so all chunks of a file reach the same task in order.
        decompressed = spark.read.text(
            path,
            lineSep=RECORD_END.decode(),
            recursiveFileLookup=True,
            pathGlobFilter="*.gz",
        )
        non_gz_files = chunks.filter(~F.col("file_path").endswith(".gz"))
        chunks = non_gz_files.union(
            decompressed.selectExpr("_metadata.file_path", "cast(value as binary)")
        )
    return chunks.mapInArrow(extract_records, "file_path string, record binary")


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write the non-null values of ``record`` to a new directory, as one gzipped archive per task."""
    unterminated = F.substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    non_null_records = records.filter(F.col("record").isNotNull()).select(unterminated)
    non_null_records.write.options(**_FAST_GZIP_OPTIONS).text(
        output_dir, lineSep=RECORD_END.decode()
    )


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, ordered headers and body."""
    header_block, separator, body = message.partition(b"\r\n\r\n")
    if not separator or b"\n\n" in header_block:
        header_block, _, body = message.partition(b"\n\n")
    start_line, *lines = header_block.decode(errors="replace").split("\n")
    headers = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return start_line.strip(), headers, body


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Return the headers keyed by lowercase name, keeping the first value for duplicate names."""
    return {name.lower(): value for name, value in reversed(headers)}


def parse_content_length(headers: Headers) -> int | None:
    """Return the ``Content-Length``, or ``None`` if it is missing or invalid."""
    length = headers_to_dict(headers).get("content-length", "")
    return (
        int(length)
        if length.isascii() and length.isdigit() and len(length) <= 10
        else None
    )


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers without a value and adding ``Content-Length``."""
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in headers if value],
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), RECORD_END, block, RECORD_END])


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on :data:`RECORD_END`."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(RECORD_END + chunk)
        return size


def _split_archive(archive: io.BufferedReader) -> Iterator[bytes]:
    stream = (
        gzip.GzipFile(fileobj=archive)
        if archive.peek().startswith(_GZIP_MAGIC)
        else archive
    )
    try:
        while header_block := _read_header_block(stream):
            length = parse_content_length(split_message(header_block)[1]) or 0
            block = stream.read(length)
            yield header_block + block + RECORD_END * (len(block) == length)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def _read_header_block(stream: BinaryIO) -> bytes:
    """Skip leading blank lines, then read up to and including the next blank line."""
    lines = []
    for line in stream:
        if line.strip():
            lines.append(line)
        elif lines:
            return b"".join([*lines, line])
    return b"".join(lines)


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
