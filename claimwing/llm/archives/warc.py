"""Read and write WARC 1.1 files, and deduplicate payloads using revisit records."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.errors import InvalidInputError
from claimwing.llm.archives.files import (
    parse_files,
    read_up_to,
    split_block,
    write_gzip_members,
)
from claimwing.operators.lookup import Lookup
from claimwing.session import materialize

HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps column names to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "block_digest": "WARC-Block-Digest",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
WARC_RECORDS_SCHEMA = (
    "".join(f"{name} string, " for name in ("path", *HEADER_FIELDS))
    + "http_headers binary, payload binary"
)

_HEADER_TO_COLUMN = {field.lower(): name for name, field in HEADER_FIELDS.items()}

# The base32hex alphabet used by Spark's `conv`, and the standard RFC 4648 Base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def format_warc_digest(sha1: Column) -> Column:
    """Format a hexadecimal SHA-1 as a WARC digest: `sha1:` followed by 32 Base32 characters."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.concat(
        F.lit("sha1:"),
        F.translate(F.concat(*groups), _BASE32HEX_DIGITS, _BASE32_DIGITS),
    )


def get_http_header(name: str) -> Column:
    """Extract a header value from `http_headers`, or null if it is missing or empty."""
    pattern = rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.decode("http_headers", "ISO-8859-1"), pattern, 1), F.lit("")
    )


def find_revisits(
    records_df: DataFrame, precedence: Column, min_payload_bytes: int
) -> DataFrame:
    """Return non-truncated responses that duplicate another's payload, with `refers_to` pointing to the original.

    Duplicates are identified by `path`, `offset` and `record_id`. The original is the first by `precedence`, with nulls
    last and ties broken by record ID. Payloads are never shuffled, and a payload may have any number of duplicates.
    """
    is_complete_response = (F.col("record_type") == "response") & F.col(
        "truncated"
    ).isNull()
    candidates_df = records_df.filter(
        is_complete_response & (F.octet_length("payload") >= min_payload_bytes)
    )
    sort_key = F.struct(
        precedence.isNull(),
        precedence.alias("precedence"),
        "record_id",
        "target_uri",
        "date",
    )
    index_df = materialize(
        candidates_df.select("path", "offset", "payload_digest", sort_key.alias("own"))
    )
    groups_df = index_df.groupBy("payload_digest").agg(
        F.min("own").alias("first"), F.count("*").alias("n_records")
    )
    originals_lookup = Lookup.measure(
        materialize(groups_df.filter(F.col("n_records") > 1).drop("n_records"))
    )
    duplicates_df = originals_lookup.attach(
        index_df, ["payload_digest"], spread_by="own.record_id", how="inner"
    )
    return duplicates_df.filter(
        F.col("own.record_id") != F.col("first.record_id")
    ).select(
        "path",
        "offset",
        "own.record_id",
        F.col("first.record_id").alias("refers_to"),
        F.col("first.target_uri").alias("refers_to_uri"),
        F.col("first.date").alias("refers_to_date"),
    )


def convert_to_revisits(records_df: DataFrame, revisit: Column) -> DataFrame:
    """Replace the payload with a reference to the original record wherever `revisit` holds a `find_revisits` row."""
    is_revisit = revisit.isNotNull()
    updated_cols = {
        "record_type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        "profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        **{
            name: revisit[name]
            for name in ("refers_to", "refers_to_uri", "refers_to_date")
        },
    }
    return records_df.withColumns(updated_cols)


def write_warc(records_df: DataFrame, output_dir: str, compression_level: int) -> None:
    """Write records to a new directory, one gzip member each, computing their content lengths and block digests.

    Rows must have `http_headers` and `payload`, and may have any `HEADER_FIELDS` columns. Null fields are omitted.
    """
    blocks_df = records_df.withColumn(
        "block", F.concat("http_headers", "payload")
    ).withColumn("sha1", F.sha1("block"))
    blocks_df = blocks_df.withColumn("block_digest", format_warc_digest(F.col("sha1")))
    fields = [
        F.concat(F.lit(f"{field}: "), name)
        for name, field in HEADER_FIELDS.items()
        if name in blocks_df.columns
    ]
    content_length = F.concat(F.lit("Content-Length: "), F.octet_length("block"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *fields, content_length, F.lit("\r\n")
    )
    write_gzip_members(
        blocks_df,
        F.concat(header.cast("binary"), "block", F.lit(b"\r\n\r\n")),
        output_dir,
        compression_level,
    )


def read_warc(files_df: DataFrame) -> DataFrame:
    """Parse rows of `path` and `content` into `WARC_RECORDS_SCHEMA` rows, failing on malformed or truncated input."""
    return parse_files(files_df, _parse_records, WARC_RECORDS_SCHEMA)


def join_original_records(
    records_df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Join each revisit to its original record. `column_map` maps output names to columns of the original.

    The added columns are null for other records. `records_df` is scanned several times, so it should be stored or
    materialized first.
    """
    original_ids_df = (
        records_df.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals_df = records_df.join(
        original_ids_df, "record_id", "left_semi"
    ).dropDuplicates(["record_id"])
    lookup = Lookup.measure(
        materialize(
            originals_df.select("record_id", *column_map.values()).toDF(
                "refers_to", *column_map
            )
        )
    )
    return lookup.attach(
        records_df.drop(*column_map), ["refers_to"], spread_by="record_id"
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    for line in filter(bytes.strip, stream):
        fields = _parse_header_fields(stream)
        content_length = fields.get("content-length", "")
        if not (line.startswith(b"WARC/") and content_length.isdecimal()):
            raise InvalidInputError(
                f"Expected a WARC record with a length, but found {line[:40]!r}."
            )
        if len(block := read_up_to(stream, int(content_length))) < int(content_length):
            raise InvalidInputError(
                f"The WARC record {fields.get('warc-record-id')} is cut short."
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        header_cols = {
            _HEADER_TO_COLUMN[field]: value
            for field, value in fields.items()
            if field in _HEADER_TO_COLUMN
        }
        yield header_cols | split_block(block, is_http=is_http)


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
