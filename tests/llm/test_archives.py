"""Tests that convert ARC files to WARC and read them back. All captures, including corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections import Counter
from itertools import batched

import pytest

from claimwing.llm.archives.arc import read_arc
from claimwing.llm.archives.convert import UNKNOWN_DATE, convert_arc
from claimwing.llm.archives.files import read_archive_files
from claimwing.llm.archives.warc import (
    HTTP_RESPONSE,
    IDENTICAL_PAYLOAD_PROFILE,
    get_http_header,
    read_warc,
    join_original_records,
)
from claimwing.operators.frames import create_small_dataframe
from tests.helpers import LARGE_DATA_CONF, session_settings
from tests.llm.corpus import collect_by_id, with_conflicting_columns

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(
    version, url, content, *, date="19961104142103", content_type="text/html"
):
    v2_fields = " 200 fac069150613fe55 - 209 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n".encode(
            "latin-1"
        )
        + content
        + b"\n"
    )


def make_version_block(version):
    content = b"%d 0 Test\nURL and so on\n" % version
    return make_arc_record(
        version, f"filedesc://v{version}.arc", content, content_type="text/plain"
    )


def make_files_df(spark, *contents):
    rows = [
        (f"file{index}" if content else None, content)
        for index, content in enumerate(contents)
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "path string, content binary")
    )


def convert_and_read_warc(spark, tmp_path, *contents, **options):
    convert_arc(make_files_df(spark, *contents), str(tmp_path / "warc"), **options)
    return read_warc(read_archive_files(spark, str(tmp_path / "warc")))


def digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_parses_headers_by_version_and_splits_records_by_length(spark):
    parts = [
        part
        for v in (1, 2, 1)
        for part in (
            make_version_block(v),
            make_arc_record(
                v, "http://a.example/x y", HTTP_OK_HEADER + EDGE_CASE_PAYLOAD
            ),
        )
    ]
    records = read_arc(make_files_df(spark, b"".join(parts))).collect()
    assert [row.offset for row in records] == [
        len(b"".join(parts[:n])) for n in range(6)
    ]
    captures = [
        (row.version, row.url, row.result_code, row.http_headers, row.payload)
        for row in records[1::2]
    ]
    assert captures == [
        (v, "http://a.example/x y", code, HTTP_OK_HEADER, EDGE_CASE_PAYLOAD)
        for v, code in ((1, None), (2, "200"), (1, None))
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_converts_each_arc_record_to_warc(spark, tmp_path, version):
    parts = [
        make_version_block(version),
        make_arc_record(
            version,
            "http://a.example/caf\xe9 au lait",
            HTTP_OK_HEADER + EDGE_CASE_PAYLOAD,
            content_type="text/html; charset=x",
        ),
        make_arc_record(
            version,
            "dns:a.example",
            b"a.example. 60 IN A 192.0.2.1",
            content_type="text/dns",
            date="200109300230",
        ),
        make_arc_record(
            version,
            "ftp://a.example/file",
            b"",
            content_type="no-type",
            date="20019999000000",
        ),
    ]
    with session_settings(spark, LARGE_DATA_CONF):
        records = collect_by_id(
            convert_and_read_warc(spark, tmp_path, b"".join(map(gzip.compress, parts))),
            "target_uri",
        )
    assert {
        uri: (row.record_type, row.date, row.content_type)
        for uri, row in records.items()
    } == {
        None: ("warcinfo", "1996-11-04T14:21:03Z", "text/plain"),
        "http://a.example/caf%E9%20au%20lait": (
            "response",
            "1996-11-04T14:21:03Z",
            HTTP_RESPONSE,
        ),
        "dns:a.example": ("response", "2001-09-30T02:30:00Z", "text/dns"),
        "ftp://a.example/file": ("resource", UNKNOWN_DATE, "application/octet-stream"),
    }
    warcinfo = records.pop(None)
    assert (
        warcinfo.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, parts[0].splitlines()[0].decode()).urn}>"
    )
    assert len({uuid.UUID(row.record_id[1:-1]) for row in records.values()}) == 3
    for row in records.values():
        assert (row.payload_digest, row.block_digest) == (
            digest(row.payload),
            digest(row.http_headers + row.payload),
        )
        assert (row.warcinfo_id, row.ip_address) == (warcinfo.record_id, "192.0.2.1")
    assert records["http://a.example/caf%E9%20au%20lait"].payload == EDGE_CASE_PAYLOAD


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    payloads = [b"short", b"long" * (5 << 20), b""]
    arc = make_version_block(1) + b"".join(
        make_arc_record(1, "http://a.example/", HTTP_OK_HEADER + payload)
        for payload in payloads
    )
    assert [
        row.payload
        for row in convert_and_read_warc(
            spark, tmp_path, gzip.compress(arc, 1)
        ).collect()[1:]
    ] == payloads
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "warc").glob("part-*")
    )
    members = []
    while remaining:
        members.append(
            (decompressor := zlib.decompressobj(wbits=31)).decompress(remaining)
        )
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 4


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_CONF])
def test_duplicate_payloads_become_revisits_of_first_capture(spark, tmp_path, plans):
    payloads = {
        n: b"hot payload" if n % 2 else b"ab" if n < 10 else b"own %d" % n
        for n in range(400)
    }
    responses = {
        n: b"HTTP/1.1 200 OK\nN: %d\n\n%s" % (n, payload)
        for n, payload in payloads.items()
    }
    captures = [
        make_arc_record(1, f"http://a.example/{n}", response)
        for n, response in responses.items()
    ]
    arcs = [
        make_version_block(1) + b"".join(captures[start::3][::-1]) for start in range(3)
    ]
    capture_number = get_http_header("n").cast("int")
    with session_settings(spark, plans):
        records_df = convert_and_read_warc(
            spark, tmp_path, *arcs, precedence=capture_number, min_revisit_bytes=3
        ).withColumn("n", capture_number)
        actual = collect_by_id(
            join_original_records(records_df.filter("n IS NOT NULL"), {"first": "n"}),
            "n",
        )
    assert {n: row.first for n, row in actual.items()} == {
        n: 1 if n % 2 and n > 1 else None for n in payloads
    }
    for n, row in actual.items():
        revisit = ("revisit", b"", IDENTICAL_PAYLOAD_PROFILE, "http://a.example/1")
        expected = revisit if row.first else ("response", payloads[n], None, None)
        assert (
            row.record_type,
            row.payload,
            row.profile,
            row.refers_to_uri,
        ) == expected
        assert row.payload_digest == digest(payloads[n])


def test_deduplication_preserves_record_order_with_null_paths(spark, tmp_path):
    urls = {
        version: [f"http://v{version}.example/{n:02}" for n in range(40)]
        for version in (1, 2)
    }
    arcs = [
        make_version_block(v)
        + b"".join(
            make_arc_record(v, url, HTTP_OK_HEADER + url[-1].encode())
            for url in urls[v]
        )
        for v in urls
    ]
    null_path_df = create_small_dataframe(
        spark, [(None, arc) for arc in arcs], "path string, content binary"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        convert_arc(null_path_df, str(tmp_path / "warc"))
    records = read_warc(read_archive_files(spark, str(tmp_path / "warc"))).collect()
    assert {
        tuple(row.target_uri for row in batch) for batch in batched(records, 41)
    } == {(None, *urls[v]) for v in urls}
    assert Counter(row.record_type for row in records) == {
        "warcinfo": 2,
        "response": 10,
        "revisit": 70,
    }


def test_reports_corruption_and_keeps_valid_records(spark, tmp_path):
    valid_record = make_arc_record(1, "http://a.example/1", HTTP_OK_HEADER + b"whole")
    last_record = make_arc_record(
        1, "http://a.example/2", HTTP_OK_HEADER + b"cut short"
    )
    arc = make_version_block(1) + b"stray\nbytes\n" + valid_record + last_record[:-7]
    records = convert_and_read_warc(spark, tmp_path, arc).collect()[1:]
    assert [
        (row.record_type, row.truncated, row.payload.strip()) for row in records
    ] == [
        ("metadata", None, b"stray\nbytes"),
        ("response", None, b"whole"),
        ("response", "unspecified", b"cut"),
    ]
    truncated_gzip = gzip.compress(valid_record) + gzip.compress(last_record)[:30]
    assert [
        row.fault for row in read_arc(make_files_df(spark, truncated_gzip)).collect()
    ] == [None, "unreadable"]


def test_handles_null_empty_and_duplicate_files(spark, tmp_path):
    arc = make_version_block(2) + make_arc_record(
        2, "http://a.example/", HTTP_OK_HEADER + b"once"
    )
    records = (
        convert_and_read_warc(spark, tmp_path, None, b"", arc, arc)
        .drop("path")
        .collect()
    )
    assert len(records) == 4 and records[:2] == records[2:]


def test_handles_empty_input(spark, tmp_path):
    assert convert_and_read_warc(spark, tmp_path).isEmpty()


@pytest.mark.parametrize(
    "content", [b"not an archive", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"]
)
def test_malformed_warc_file_raises(spark, content):
    with pytest.raises(Exception, match="WARC record"):
        read_warc(make_files_df(spark, content)).collect()
