"""Tests for records derived from WARC responses. All pages are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import json
import zlib
from hashlib import sha1

import pyarrow as pa
import pytest

from tests.comparison import assert_rows
from tillhouse.llm.page_content import parse_page
from tillhouse.llm.warc import derive_records, write_records
from tillhouse.llm.warc_format import verify_digest, read_records

ARCHIVE_SCHEMA = "path string, content binary"
PAGE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute; list</title><meta name="Robots" content='all'>
<script src=app.js>var x = "</p>";</script><style>p {}</style></head><body><!-- hidden -->
<p title="a > b">1 < 2, see <A HREF="/menu?a=1&amp;b=2">the <b>menu</b></A><br>WARC/1.1 naïve</body></html>"""
EXPECTED_TEXT = "Café list\n1 < 2, see the menu\nWARC/1.1 naïve"


def labelled_digest(data):
    return "sha1:" + base64.b32encode(sha1(data).digest()).decode()


def response(
    name, payload, http_headers="Content-Type: text/html", warc="", kind="response"
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: http://example.com/{name}\r\n{warc}content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_records_are_linked_and_preserve_headers_and_digests(frame):
    digest = labelled_digest(PAGE_HTML.encode())
    http_headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b"
    source = response(
        "a",
        PAGE_HTML.encode(),
        http_headers,
        f"WARC-Payload-Digest: {digest}\r\nX-Note: two\r\n lines\r\n",
    )
    metadata, conversion = derive_records(
        frame([("f", source)], ARCHIVE_SCHEMA)
    ).collect()

    assert (conversion.record_type, conversion.block) == ("conversion", EXPECTED_TEXT)
    for record in (metadata, conversion):
        assert (
            record.refers_to == "<urn:test:a>"
            and record.source_payload_digest == digest
            and record.source_verified
        )
        assert record.block_digest == labelled_digest(record.block.encode())
        assert (
            "WARC-Refers-To: <urn:test:a>\r\n" in record.header
            and "2024-05-06T07:08:09Z" in record.header
        )
    assert f"WARC-Concurrent-To: {conversion.record_id}\r\n" in metadata.header

    envelope = json.loads(metadata.block)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"]["X-Note"] == "two lines"
    assert (
        http_metadata["Headers"]["Set-Cookie"] == ["a", "b"]
        and http_metadata["Response-Message"]["Status"] == "200"
    )
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café list", "Metas": [{"name": "Robots", "content": "all"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "app.js"},
            {"path": "A@/href", "url": "/menu?a=1&b=2", "text": "the menu"},
        ],
    }


def test_handles_encodings_and_media_types(frame):
    gzipped = gzip.compress("<p>größe</p>".encode("latin-1"))
    chunked = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    http_headers = "Content-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    sources = {
        "packed": response("a", chunked, http_headers),
        "meta": response("b", '<meta charset="cp1252">€5'.encode("cp1252")),
        "unknown charset": response(
            "c", b"<b>x\xff</b>", "Content-Type: text/plain; charset=nonsense"
        ),
        "empty": response("d", b""),
        "image": response("e", b"\x89PNG", "Content-Type: image/png"),
    }
    records_df = derive_records(frame(sources.items(), ARCHIVE_SCHEMA))
    expected = {
        "packed": "größe",
        "meta": "€5",
        "unknown charset": "<b>x�</b>",
        "empty": "",
    }
    assert_rows(
        records_df.filter("record_type = 'conversion'").select("path", "block"),
        expected.items(),
    )
    assert records_df.filter("record_type = 'metadata'").count() == len(sources)


def test_reports_corrupt_records_and_continues_reading(frame):
    valid_record = response("a", b"fine")
    sources = {
        "junk": b"junk\r\nmore junk\r\n" + valid_record,
        "cut": valid_record[:-10],
        "gzip": gzip.compress(valid_record)[:40],
        "bomb": response("b", gzip.compress(bytes(5000))),
        "altered": response(
            "c", b"now", warc=f"WARC-Payload-Digest: {labelled_digest(b'then')}\r\n"
        ),
    }
    records_df = derive_records(
        frame(sources.items(), ARCHIVE_SCHEMA), max_inflated_bytes=1000
    )
    expected = [
        ("junk", None, None, "no WARC record starts here"),
        ("junk", "metadata", None, None),
        ("junk", "conversion", None, None),
        ("cut", None, None, "the block is cut short"),
        ("gzip", None, None, "the gzip stream is broken"),
        ("bomb", "metadata", None, "the payload inflates to over 1000 bytes"),
        ("altered", "metadata", False, None),
        ("altered", "conversion", False, None),
    ]
    assert_rows(
        records_df.select("path", "record_type", "source_verified", "problem"), expected
    )


def test_files_round_trip(spark, tmp_path):
    members = [
        response("q", b"", kind="request"),
        response("a", PAGE_HTML.encode()),
        response("b", b"<p>long" * 100_000),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    write_records(
        derive_records(spark.read.format("binaryFile").load(str(tmp_path))),
        f"{tmp_path}/derived",
    )

    def read_output(kind):
        files = (tmp_path / f"derived/record_type={kind}").glob("*.gz")
        return [record for path in files for record in read_records(path.read_bytes())]

    assert [block.decode() for _, block in read_output("conversion")] == [
        EXPECTED_TEXT,
        "\n".join(["long"] * 100_000),
    ]
    assert [
        headers.get("warc-refers-to") for headers, _ in read_output("metadata")
    ] == ["<urn:test:a>", "<urn:test:b>"]
    assert all(
        verify_digest(headers.get("WARC-Block-Digest"), block)
        for headers, block in read_output("metadata")
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(frame):
    rows = [(None, response("a", b"x"), 1)] * 2 + [
        ("null", None, 2),
        ("empty", b"", None),
    ]
    archives_df = frame(rows, f"{ARCHIVE_SCHEMA}, block int")
    record_counts_df = derive_records(archives_df).groupBy("path", "record_id").count()
    assert_rows(record_counts_df.drop("record_id"), [(None, 2)] * 2)
    assert_rows(derive_records(archives_df.limit(0)), [])


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<script>", "<a href=x>y", "<p '"]
)
def test_unclosed_markup_parses_in_linear_time(unit):
    assert len(parse_page(unit * 100_000).text) <= len(unit) * 100_000


def convert_archives(frame, sources, **options):
    records_df = derive_records(frame(sources.items(), ARCHIVE_SCHEMA), **options)
    result_df = records_df.filter("record_type = 'conversion' OR problem IS NOT NULL")
    return result_df.selectExpr("path", "coalesce(problem, block)")


def test_decodes_character_references_of_any_length(frame):
    nines, zeros = "9" * 5000, "0" * 5000
    page = f'<a href="&#{nines};">&#{nines}; &#{zeros}65; &#{zeros}; &#x{nines}; &#233;</a>'
    assert_rows(
        convert_archives(frame, {"long": response("a", page.encode())}),
        [("long", "\ufffd A \ufffd \ufffd é")],
    )


def test_charset_detection_matches_browser_behavior(frame):
    text = "“hé” C:\\new"
    cases = {
        "mark before header": (text.encode("utf-16"), "utf-8"),
        "utf-8 mark": (text.encode("utf-8-sig"), "koi8-r"),
        "superset": (text.encode("cp1252"), "ISO-8859-1"),
        "unknown header": (
            b'<meta charset="windows-1252">' + text.encode("cp1252"),
            "none",
        ),
        "impossible meta": (b'<meta charset="utf-16">' + text.encode(), ""),
        **{
            codec: (text.encode(), codec)
            for codec in ("unicode_escape", "punycode", "idna", "hex", "undefined")
        },
    }
    sources = {
        name: response("a", body, f"Content-Type: text/html; charset={charset}")
        for name, (body, charset) in cases.items()
    }
    assert_rows(convert_archives(frame, sources), [(name, text) for name in cases])


@pytest.mark.parametrize(
    ("encoding", "compress"),
    [
        ("deflate", zlib.compress),
        ("deflate", lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS)),
        ("br", lambda data: pa.compress(data, "brotli", asbytes=True)),
        ("zstd", lambda data: pa.compress(data, "zstd", asbytes=True)),
    ],
)
def test_decompresses_payloads_within_size_limit(frame, encoding, compress):
    cases = {
        "whole": compress(PAGE_HTML.encode()),
        "empty": b"",
        "bomb": compress(bytes(10**6)),
        "broken": b"\xff" * 20,
    }
    http_headers = f"Content-Type: text/html\r\nContent-Encoding: {encoding}"
    sources = {
        name: response("a", payload, http_headers) for name, payload in cases.items()
    }
    expected = [
        EXPECTED_TEXT,
        "",
        "the payload inflates to over 1000 bytes",
        "the compressed payload is broken",
    ]
    assert_rows(
        convert_archives(frame, sources, max_inflated_bytes=1000), zip(cases, expected)
    )
