"""Convert legacy ARC files to WARC.

ARC has no record IDs, record types or digests. They are derived deterministically from each record, so converting a
file again produces the same records regardless of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.llm.archives.arc import (
    TRUNCATED,
    UNREADABLE,
    read_arc,
    read_arc_with_annotations,
)
from claimwing.llm.archives.warc import (
    HTTP_RESPONSE,
    convert_to_revisits,
    find_revisits,
    format_warc_digest,
    write_warc,
)

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The RFC 4122 UUID namespace for URLs.
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")

# Placeholders that ARC writers use for unknown field values.
_UNKNOWN_VALUES = ("-", "0", "0.0.0.0", "no-type")


def convert_arc(
    files_df: DataFrame,
    output_dir: str,
    *,
    precedence: Column | None = None,
    min_revisit_bytes: int | None = 0,
    compression_level: int = 1,
) -> None:
    """Convert ARC files, given as rows of `path` and `content`, to WARC files in a new directory.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the first by `precedence`
    (the earliest by default) keeps its payload and the rest become revisit records. Pass `min_revisit_bytes=None` to
    disable deduplication. Records from each ARC file stay contiguous and in order, following their warcinfo record.

    Null or empty files produce no records, nor does an empty input. Payloads may be empty or of any length. A file
    supplied twice yields its records twice, with the same IDs. See `to_warc_records` for how corrupt data is handled.
    """
    records_df = to_warc_records(read_arc(files_df))
    if min_revisit_bytes is not None:
        revisits_df = find_revisits(
            records_df,
            F.col("date") if precedence is None else precedence,
            min_revisit_bytes,
        )
        matching_revisit = F.get(
            F.filter("notes", lambda note: note["record_id"] == F.col("record_id")), 0
        )
        annotated_df = to_warc_records(
            read_arc_with_annotations(files_df, revisits_df)
        ).withColumn("revisit", matching_revisit)
        records_df = convert_to_revisits(annotated_df, F.col("revisit"))
    write_warc(records_df, output_dir, compression_level)


def to_warc_records(arc_df: DataFrame) -> DataFrame:
    """Add the equivalent WARC record fields to each row returned by `read_arc`.

    A file's version block maps to a warcinfo record, HTTP and DNS responses to response records, and the rest to
    resource records. Truncated records are flagged, and unreadable bytes are preserved in metadata records.
    Unparseable dates fall back to `UNKNOWN_DATE`.
    """
    url = F.col("url")
    is_http = F.octet_length("http_headers") > 0
    is_filedesc = url.startswith("filedesc:")
    is_unreadable = F.col("fault").eqNullSafe(UNREADABLE)
    is_capture = ~is_unreadable & ~is_filedesc
    hashed_df = arc_df.withColumns(
        {
            "payload_sha1": F.sha1("payload"),
            "file_name": _name_hash(F.col("file_header")),
        }
    )
    record_key = F.concat_ws(
        " ", "file_header", "offset", "url", "archive_date", "payload_sha1"
    )
    hashed_df = hashed_df.withColumn(
        "name",
        F.when(is_filedesc, F.col("file_name")).otherwise(_name_hash(record_key)),
    )
    record_type = (
        F.when(is_unreadable, "metadata")
        .when(is_filedesc, "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = F.coalesce(
        F.when(is_http, HTTP_RESPONSE),
        _unknown_to_null("content_type"),
        F.lit("application/octet-stream"),
    )
    fields = {
        "record_type": record_type,
        "record_id": _uuid_urn(F.col("name")),
        "date": _to_iso_date(F.col("archive_date")),
        "target_uri": F.when(is_capture, F.replace(url, F.lit(" "), F.lit("%20"))),
        "ip_address": F.when(is_capture, _unknown_to_null("ip_address")),
        "warcinfo_id": F.when(
            is_capture & (F.col("file_header") != ""), _uuid_urn(F.col("file_name"))
        ),
        "truncated": F.when(F.col("fault") == TRUNCATED, "unspecified"),
        "payload_digest": F.when(is_capture, format_warc_digest(F.col("payload_sha1"))),
        "content_type": content_type,
        "http_headers": F.coalesce("http_headers", F.lit(b"")),
    }
    return hashed_df.withColumns(fields).drop("payload_sha1", "file_name", "name")


def _unknown_to_null(col_name: str) -> Column:
    return F.when(~F.col(col_name).isin(*_UNKNOWN_VALUES), F.col(col_name))


def _name_hash(name: Column) -> Column:
    return F.sha1(F.concat(F.lit(_URL_NAMESPACE), name.cast("binary")))


def _uuid_urn(name_hash: Column) -> Column:
    """Format a `_name_hash` result as a version 5 UUID URN."""
    variant = F.translate(F.substring(name_hash, 17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        F.substring(name_hash, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
    )


def _to_iso_date(archive_date: Column) -> Column:
    """Convert UTC YYYYMMDDhhmmss to ISO 8601, regardless of the session time zone. Trailing fields may be missing."""
    iso_date = F.regexp_replace(
        F.rpad(archive_date, 14, "0"),
        "(....)(..)(..)(..)(..)(..)",
        "$1-$2-$3T$4:$5:$6Z",
    )
    return F.when(iso_date.try_cast("timestamp").isNotNull(), iso_date).otherwise(
        UNKNOWN_DATE
    )
