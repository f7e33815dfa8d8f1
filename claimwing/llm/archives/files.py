"""Archive file I/O through Spark's built-in data sources, to support any storage backend and safe task retries."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwing.llm.rows import make_row_udf

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEADERS = re.compile(rb"\n\r?\n|\Z")
_BATCH_BYTES = 4 << 20
_READ_BYTES = 16 << 20

# Estimated per-record overhead in a batch, excluding the payload.
_RECORD_BYTES = 512


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read each file in a directory as a row of `path` and `content`. Files are limited to 2 GB each."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
        .select("path", "content")
    )


def parse_files(
    files_df: DataFrame,
    parser: Callable[..., Iterator[Mapping]],
    schema_ddl: str,
    *extra_cols: str,
) -> DataFrame:
    """Parse plain or gzipped files into records tagged with their source `path`. Decompression is streamed.

    `parser` receives a file's stream followed by its `extra_cols` values. Each record must have a `payload`, but only
    the fields in `schema_ddl` are sent back to the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for path, content, *values in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            file_metadata = {"path": path.as_py()}
            for record in parser(
                _open_decompressed(content.as_py() or b""),
                *(value.as_py() for value in values),
            ):
                buffer.append({**file_metadata, **record})
                if (
                    n_bytes := n_bytes + len(record["payload"]) + _RECORD_BYTES
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files_df.select("path", "content", *extra_cols).mapInArrow(
        parse_batches, schema
    )


def write_gzip_members(
    df: DataFrame, record: Column, output_dir: str, compression_level: int
) -> None:
    """Write each row's binary `record` as a separate gzip member, with one file per task in a new directory.

    Spark's text writer passes bytes through unchanged but appends a separator to every row. A gzip member ends with
    the high byte of its uncompressed length, normally zero, so that byte is stripped and restored by the NUL separator.
    Output files keep the names Spark assigns.
    """

    def compress_record(data: bytes) -> bytes:
        compressed = gzip.compress(data, compression_level, mtime=0)
        # For records of 16 MiB or more, append an empty member so the output still ends in a zero byte.
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    df.select(
        make_row_udf(compress_record, "binary")(record).cast("string")
    ).write.text(output_dir, compression="none", lineSep="\0")


def read_up_to(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read up to `n_bytes` in chunks, to avoid over-allocating when a declared length exceeds the file size."""
    chunks = []
    while chunk := stream.read(min(n_bytes, _READ_BYTES)):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    return b"".join(chunks)


def split_block(block: bytes, *, is_http: bool) -> dict[str, bytes]:
    """Split a record's content block into `http_headers`, including the trailing blank line, and `payload`."""
    headers_end = _END_OF_HEADERS.search(block).end() if is_http else 0
    return {"http_headers": block[:headers_end], "payload": block[headers_end:]}


def _open_decompressed(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
