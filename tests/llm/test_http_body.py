"""Tests that stored HTTP bodies are decoded to text as a browser would decode them.

All bodies are synthetic, and some are deliberately corrupt.
"""

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimlake.llm.http_body import UndecodableBody, decode_body
from claimlake.llm.warc_format import encode_record
from claimlake.llm.warc_source import read_warc

CONTENT_ENCODERS = [
    ("identity", bytes),
    ("GZIP", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS)),
    ("deflate, gzip", lambda data: gzip.compress(zlib.compress(data))),
]


def encode_chunked(body, chunk_size):
    chunks = [
        body[offset : offset + chunk_size] for offset in range(0, len(body), chunk_size)
    ]
    return b"".join(
        b"%x;a=b\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


@given(st.text("a0;\r\né漢"), st.sampled_from(CONTENT_ENCODERS), st.integers(1, 40))
def test_text_round_trips_through_content_and_transfer_encodings(
    text, encoder, chunk_size
):
    headers = {"content-encoding": encoder[0], "transfer-encoding": "chunked"}
    assert (
        decode_body(
            headers, encode_chunked(encoder[1](text.encode()), chunk_size), 1 << 20
        )
        == text
    )


@pytest.mark.parametrize(
    ("headers", "body", "expected"),
    [
        ({"content-type": 'text/html; Charset="ISO-8859-1"'}, b"\xe9\x80", "é€"),
        ({"content-type": "text/html; charset=latin1"}, "é".encode("utf-16"), "é"),
        (
            {"content-type": "charset=hex"},
            b"<meta charset=koi8-r>\xdd",
            "<meta charset=koi8-r>щ",
        ),
        ({"content-type": "text/html; charset=none"}, b"\xc3\xa9\xff", "é\ufffd"),
        ({"transfer-encoding": "chunked"}, b"<p>joined</p>", "<p>joined</p>"),
        ({"content-encoding": "br"}, b"", ""),
    ],
)
def test_detects_charset(headers, body, expected):
    assert decode_body(headers, body, 100) == expected


@pytest.mark.parametrize(
    ("coding", "body", "reason"),
    [
        ("chunked", b"f" * 20 + b"\r\nab", "cut off"),
        ("gzip", gzip.compress(b"ab", mtime=0)[:-5], "cut off"),
        ("gzip", gzip.compress(bytes(101), mtime=0), "more than 100 bytes"),
        ("br", b"ab", "not supported"),
    ],
)
def test_undecodable_body_raises_instead_of_truncating(coding, body, reason):
    with pytest.raises(UndecodableBody, match=reason):
        decode_body({"transfer-encoding": coding}, body, 100)


def test_read_warc_decodes_text_only_when_requested_and_keeps_all_records(
    spark, tmp_path
):
    http_header = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n"
    blocks = [
        ("application/http", http_header + body)
        for body in (gzip.compress("é".encode()), b"\xff")
    ]
    blocks.append(("text/plain; charset=latin1", b"\xf6"))
    records = (
        encode_record([("Content-Type", content_type)], block)
        for content_type, block in blocks
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    assert "text" not in read_warc(spark, str(tmp_path)).columns
    assert read_warc(spark, str(tmp_path), ["text", "error"]).collect() == [
        ("é", None),
        (None, "the compressed body is damaged or cut off"),
        ("ö", None),
    ]
