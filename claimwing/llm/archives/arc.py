"""Reader for ARC files, versions 1 and 2.

A record consists of a header line, a content block of the declared length, and a newline. Each file begins with a
`filedesc` record, whose content starts with the version that determines the format of subsequent header lines.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.llm.archives.files import parse_files, read_up_to, split_block
from claimwing.operators.lookup import Lookup
from claimwing.session import materialize

ARC_RECORDS_SCHEMA = (
    "path string, offset bigint, version int, url string, ip_address string, archive_date string, "
    "content_type string, result_code string, checksum string, location string, file_header string, "
    "http_headers binary, payload binary, fault string"
)

TRUNCATED, UNREADABLE = "truncated", "unreadable"

# Header line fields for each ARC version. Old crawlers left spaces in URLs and after a media type's semicolon.
_COMMON_FIELDS = (
    rb"(?P<url>[A-Za-z][A-Za-z0-9+.-]*:.*?) (?P<ip_address>\S+) (?P<archive_date>\d{8,17}) "
    rb"(?P<content_type>\S+(?:(?<=;) \S+)*)"
)
_VERSION_2_FIELDS = (
    rb" (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + _LENGTH),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH),
}

_PRINTABLE = bytes(range(0x20, 0x7F))


def read_arc(files_df: DataFrame) -> DataFrame:
    """Parse rows of `path` and `content` into `ARC_RECORDS_SCHEMA` rows. `offset` is in decompressed bytes.

    An HTTP response is split into `http_headers`, including the trailing blank line, and `payload`. For other records,
    the entire content is the payload. `file_header` is the header line of the preceding `filedesc` record.

    Corrupt data is never skipped silently. If a file ends mid-record, that record's `fault` is "truncated". Unparseable
    bytes between records, and the end of a corrupt gzip stream, produce rows whose `fault` is "unreadable". A null or
    empty file produces no records.
    """
    return parse_files(files_df, _parse_records, ARC_RECORDS_SCHEMA)


def read_arc_with_annotations(files_df: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the `read_arc` records with a `notes` array of the annotations matching their `path` and `offset`.

    Annotations are joined to whole files before decompression. This preserves record order and, if the annotations are
    too large to broadcast, shuffles the files while still compressed. Each task holds only its own files' annotations.
    """
    file_notes_df = notes.groupBy("path").agg(
        F.collect_set(F.struct(*notes.drop("path").columns)).alias("notes")
    )
    annotated_df = Lookup.measure(materialize(file_notes_df)).attach(
        files_df.select("path", "content"), ["path"], spread_by="content"
    )
    schema_ddl = f"{ARC_RECORDS_SCHEMA}, notes {file_notes_df.schema['notes'].dataType.simpleString()}"
    return parse_files(annotated_df, _parse_annotated_records, schema_ddl, "notes")


def _parse_annotated_records(
    stream: BinaryIO, notes: list[dict] | None
) -> Iterator[dict]:
    notes_by_offset = defaultdict(list)
    for note in notes or ():
        notes_by_offset[note["offset"]].append(note)
    return (
        record | {"notes": notes_by_offset.get(record["offset"])}
        for record in _parse_records(stream)
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version = 1
    file_header = ""
    offset = 0
    unparsed_bytes = bytearray()
    try:
        for line in stream:
            is_filedesc = line.startswith(b"filedesc:")
            candidate_versions = (2, 1) if is_filedesc else (version,)
            if not (
                header := next(
                    filter(
                        None,
                        (_HEADER_LINES[v].fullmatch(line) for v in candidate_versions),
                    ),
                    None,
                )
            ):
                unparsed_bytes += line
                offset += len(line)
                continue
            if unparsed_bytes.strip():
                yield _make_unreadable_record(offset, unparsed_bytes)
            unparsed_bytes.clear()
            block = read_up_to(stream, int(header["length"]))
            if is_filedesc:
                version, file_header = (
                    2 if block.startswith(b"2") else 1
                ), _escape_non_printable(line.strip())
            yield {
                **{
                    name: _escape_non_printable(value)
                    for name, value in header.groupdict().items()
                },
                "offset": offset,
                "version": version,
                "file_header": file_header,
                **split_block(
                    block,
                    is_http=line[:4].lower() == b"http" and block.startswith(b"HTTP/"),
                ),
                "fault": TRUNCATED if len(block) < int(header["length"]) else None,
            }
            offset += len(line) + len(block)
    except (EOFError, OSError, zlib.error):
        yield _make_unreadable_record(offset, unparsed_bytes)
    else:
        if unparsed_bytes.strip():
            yield _make_unreadable_record(offset, unparsed_bytes)


def _make_unreadable_record(end_offset: int, unparsed_bytes: bytearray) -> dict:
    return {
        "offset": end_offset - len(unparsed_bytes),
        "payload": bytes(unparsed_bytes),
        "fault": UNREADABLE,
    }


def _escape_non_printable(field: bytes) -> str:
    return (
        quote(field, safe=_PRINTABLE)
        if field.translate(None, _PRINTABLE)
        else field.decode()
    )
