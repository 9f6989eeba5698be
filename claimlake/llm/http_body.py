"""Decode raw HTTP bodies stored by a crawler into text."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Mapping
from contextlib import suppress

_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(
    r"""(?:charset|encoding)\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
# HTML requires a page to declare its charset within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these declared charsets using a superset.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
}
# Auto-detect a gzip or zlib header first, then fall back to raw deflate, which some servers send.
_DEFLATE_WBITS = (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)


class UndecodableBody(ValueError):
    """Raised when a body's content encoding or transfer encoding cannot be decoded."""


def decode_body(headers: Mapping[str, str], body: bytes, max_bytes: int) -> str:
    """Dechunk and decompress an HTTP body, then decode it to text.

    The charset is taken from, in order of precedence: the byte-order mark, ``content-type``, the
    page's own declaration, and finally UTF-8. Undecodable bytes are replaced with U+FFFD.

    Args:
        headers: header values keyed by lowercase name.
        body: raw body bytes as stored.
        max_bytes: maximum decompressed size. Larger bodies are rejected, never truncated.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(
        encodings.lower().replace(",", " ").split() if body else []
    ):
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            body = _inflate(body, max_bytes)
        elif encoding != "identity":
            raise UndecodableBody(f"the coding {encoding} is not supported")
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charset_hints = f"{headers.get('content-type', '')};{body[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
    for charset in bom_charsets + _CHARSET_PATTERN.findall(charset_hints):
        with suppress(LookupError, UnicodeError):
            return body.decode(
                _CHARSET_SUPERSETS.get(codecs.lookup(charset).name, charset), "replace"
            )
    return body.decode(errors="replace")


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so unchunked input is returned as is.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    if chunks:
        raise UndecodableBody("the chunked body is cut off")
    return body


def _inflate(body: bytes, max_bytes: int) -> bytes:
    for wbits in _DEFLATE_WBITS:
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            decompressed = decompressor.decompress(body, max_bytes + 1)
            if len(decompressed) > max_bytes:
                raise UndecodableBody(
                    f"the body inflates to more than {max_bytes} bytes"
                )
            if decompressor.eof:
                return decompressed
    raise UndecodableBody("the compressed body is damaged or cut off")
