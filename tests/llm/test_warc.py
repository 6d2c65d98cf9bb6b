"""Test that derived WARC records are valid, refer to their response, and round-trip through files.

All archives here, including the corrupt ones, are synthetic test data.
"""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from lotledger.llm.warc import build_derivatives, derive_records, read_warc, write_warc
from lotledger.llm.warc_format import parse_html
from tests.llm.corpus import generate_random_text, add_placeholder_columns

PAGE = (
    "<!DOCTYPE html><title>Café &amp; more</title><style>p{}</style><script>a='</p>'</script>"
    "<!-- <p>hidden --><p>One <b>bold</b>\n line<br>1 < 2 "
    "<A title='x>y' HREF=\"/a?b&amp;c\">link</a>"
)
HTML = "Content-Type: text/html"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    body: bytes, *headers: str, kind: str = "response", number: int = 1
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        "WARC-Date: 2024-05-06T07:08:09Z\r\nwarc-target-uri: https://example.org/\r\n"
        f"X-Note: folded\r\n  value\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_and_validate_record(record: bytes) -> tuple[dict, bytes]:
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = rest[:-4]
    assert (version, rest[-4:]) == ("WARC/1.1", b"\r\n\r\n")
    assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1(block),
    )
    return headers, block


def records(spark, values: list):
    return spark.createDataFrame([(value,) for value in values], "record binary")


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    source = response(PAGE.encode(), HTML, "Set-Cookie: a", "Set-Cookie: b")
    row, duplicate_row = derive_records(
        add_placeholder_columns(records(spark, [source] * 2), "status", "x")
    ).collect()
    assert row == duplicate_row and (row.status, row.x) == ("converted", "mine")
    conversion_headers, text = parse_and_validate_record(row.conversion_record)
    metadata_headers, block = parse_and_validate_record(row.metadata_record)
    assert text.decode() == "Café & more\nOne bold line\n1 < 2 link"
    for headers, kind in (
        (conversion_headers, "conversion"),
        (metadata_headers, "metadata"),
    ):
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            kind,
            row[f"{kind}_id"],
        )
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:test:1>"
        assert headers["WARC-Target-URI"] == "https://example.org/"
        assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"
    assert (
        metadata_headers["WARC-Concurrent-To"] == row.conversion_id != row.metadata_id
    )
    metadata = json.loads(block)
    assert (
        dict(metadata["warc"]["headers"])["WARC-Block-Digest"]
        == metadata["warc"]["digest"]
    )
    assert ["X-Note", "folded value"] in metadata["warc"]["headers"]
    assert metadata["http"]["headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert metadata["http"]["digest"] == row.payload_digest == sha1(PAGE.encode())
    assert metadata["page"]["links"] == [{"tag": "a", "url": "/a?b&c", "text": "link"}]


def test_assigns_expected_status_to_each_input_type(spark):
    compressed = gzip.compress(b"<p>packed")
    long_text = generate_random_text(0, 300_000)
    chunked = b"3\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    chunked_header = "Transfer-Encoding: chunked"
    gzip_header = "Content-Encoding: gzip"
    cases = [
        (response(chunked, HTML, chunked_header, gzip_header), "converted", "packed"),
        (response(b"caf\xe9", f"{HTML}; charset=ISO-8859-1"), "converted", "café"),
        (response(b"<meta charset=nonesuch>a\xff"), "converted", "a\ufffd"),
        (response(b"a <b>", "Content-Type: text/plain"), "converted", "a <b>"),
        (response(b""), "converted", ""),
        (response(long_text.encode()), "converted", long_text),
        (response(b"\x89PNG", "Content-Type: image/png"), "not_text", None),
        (response(compressed[:-9], gzip_header), "unreadable", None),
        (response(gzip.compress(b" " * 2000), gzip_header), "unreadable", None),
        (response(b"zz\r\n", chunked_header), "unreadable", None),
        (response(b"good").replace(b"good", b"evil"), "digest_mismatch", None),
        (response(b"", kind="request"), "not_response", None),
        (response(b"cut short")[:-9], "malformed", None),
        (b"", "malformed", None),
        (None, "malformed", None),
    ]
    derived_df = derive_records(
        records(spark, [case[0] for case in cases]), max_inflated_bytes=1000
    )
    for row, (_, status, text) in zip(derived_df.collect(), cases, strict=True):
        assert row.status == status
        assert (
            row.conversion_record
            and parse_and_validate_record(row.conversion_record)[1].decode()
        ) == text
        assert (row.metadata_record is None) == (
            status in ("not_response", "malformed")
        )
    assert derive_records(records(spark, [])).collect() == []


@pytest.mark.parametrize(
    "junk", ["<a ", "<a '", '<a "x', "<!--", "<script>", "<", "&", "'"]
)
def test_parses_malformed_html_in_linear_time(junk):
    start_time = time.process_time()
    parse_html("<a " + junk * 100_000)
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, tmp_path, compression):
    sources = [
        response(bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n", number=n)
        for n in range(20)
    ]
    write_warc(
        records(spark, [*sources, None]), "record", str(tmp_path / "out"), compression
    )
    rows = read_warc(spark, str(tmp_path / "out")).collect()
    assert sorted(row.record for row in rows) == sorted(sources)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    sources = [
        response(b"small"),
        response(b"x" * 2**24, number=2),
        response(b"", number=3),
    ]
    write_warc(records(spark, sources).coalesce(1), "record", str(tmp_path / "out"))
    (archive,) = (tmp_path / "out").glob("part-*")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [sha1(member) for member in members if member] == list(map(sha1, sources))


def test_derivative_archives_match_manifest(spark, tmp_path):
    image_response = response(b"\x89PNG", "Content-Type: image/png", number=2)
    sources = [
        response(PAGE.encode(), HTML),
        image_response,
        response(b"", kind="request", number=3),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(sources))
    manifest = build_derivatives(
        spark, str(tmp_path / "crawl.warc"), str(tmp_path)
    ).collect()
    assert [row.status for row in manifest] == ["converted", "not_text", "not_response"]
    for kind, count in (("metadata", 2), ("conversion", 1)):
        written_rows = read_warc(spark, str(tmp_path / kind)).collect()
        record_headers = [
            parse_and_validate_record(row.record)[0] for row in written_rows
        ]
        references = [
            (headers["WARC-Record-ID"], headers["WARC-Refers-To"])
            for headers in record_headers
        ]
        assert references == [
            (row[f"{kind}_id"], row.refers_to) for row in manifest[:count]
        ]


def test_truncated_archive_yields_valid_records_then_null(spark, tmp_path):
    members = [gzip.compress(response(b"page", number=n)) for n in range(2)]
    (tmp_path / "cut.warc.gz").write_bytes(members[0] + members[1][:60])
    actual = [row.record for row in read_warc(spark, str(tmp_path)).collect()]
    assert actual == [response(b"page", number=0), None]
