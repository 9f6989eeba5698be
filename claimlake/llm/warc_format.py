"""Read and write WARC (ISO 28500) records, uncompressed or gzip-compressed."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

VERSION = b"WARC/1.1"

_CRLF = b"\r\n"
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 12
_SKIP_CHUNK_BYTES = 1 << 20
# Prefix of the gzip "sl" (skip length) extra field, which stores the member's compressed and
# uncompressed sizes. It must be the member's only extra field.
_SKIP_LENGTH_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_MAGIC_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04"


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


class WarcRecord:
    """A WARC record with parsed headers and a lazily read content block.

    Attributes:
        offset: Byte offset of the record, or of the gzip member that contains it.
        headers: Header values keyed by lowercase name. Repeated headers are joined with commas.
    """

    def __init__(self, offset: int, stream: BinaryIO) -> None:
        self.offset, self._stream = offset, stream
        header_block = _read_header_block(stream, _MAX_HEADER_BYTES)
        self.headers = parse_header_fields(header_block.decode(errors="replace"))
        content_length = self.headers.get("content-length", "")
        if not header_block.startswith(b"WARC/") or not content_length.isdecimal():
            raise CorruptArchiveError(f"no WARC header at byte {offset}")
        self._left = int(content_length)

    def read_http_head(self) -> str | None:
        """Read the HTTP start line and headers, if any. Call this before ``read_payload``."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None
        header_block = _read_header_block(
            self._stream, min(self._left, _MAX_HEADER_BYTES)
        )
        self._left -= len(header_block)
        return header_block.decode("latin-1")

    def read_payload(self) -> bytes:
        """Read the rest of the content block without decoding it."""
        return self._read(self._left)

    def skip(self) -> None:
        """Skip the rest of the content block, seeking if the stream supports it."""
        if self._stream.seekable() and self._left:
            self._stream.seek(self._left - 1, io.SEEK_CUR)
            self._left = 1
        while self._left:
            self._read(min(self._left, _SKIP_CHUNK_BYTES))

    def _read(self, num_bytes: int) -> bytes:
        data = self._stream.read(num_bytes)
        if len(data) < num_bytes:
            raise CorruptArchiveError(f"the record at byte {self.offset} is cut off")
        self._left -= num_bytes
        return data


def parse_header_fields(header_block: str) -> dict[str, str]:
    """Parse a WARC or HTTP header block into fields by lowercase name, skipping the start line."""
    fields: dict[str, str] = {}
    name = None
    for line in header_block.split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            name, value = (part.strip(" \t\r") for part in line.split(":", 1))
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def read_records(file: BinaryIO, start: int, stop: int) -> Iterator[WarcRecord]:
    """Yield the records that start within a byte range of an uncompressed or gzipped file.

    ``start`` must be on a record or gzip member boundary.
    """
    file.seek(start)
    if file.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        file.seek(start)
        while _advance_to_next_record(file) and file.tell() < stop:
            yield (record := WarcRecord(file.tell(), file))
            record.skip()
        return
    while start < stop:
        member = _GzipMember(file, start)
        stream = io.BufferedReader(member, 1024)
        while _advance_to_next_record(stream):
            yield (record := WarcRecord(start, stream))
            if member.stated_end:
                break
            record.skip()
        start = member.stated_end or member.end
    if start > stop:
        raise CorruptArchiveError(f"the record before byte {stop} is cut off")


def encode_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record, percent-encoding CR and LF in headers to prevent header injection."""
    lines = [
        f"{name}: {value}" for name, value in (*headers, ("Content-Length", len(block)))
    ]
    escaped_lines = (
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    return _CRLF.join([VERSION, *escaped_lines, b"", block, b"", b""])


def gzip_member(data: bytes) -> bytes:
    """Compress ``data`` into one gzip member that records its length so readers can skip it."""
    compressed = zlib.compress(data, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(data), len(data))
    length = _MEMBER_HEADER_BYTES + len(compressed) + len(trailer)
    header = struct.pack(
        _MEMBER_HEADER_FORMAT,
        _GZIP_MAGIC_WITH_EXTRA,
        _SKIP_LENGTH_FIELD,
        length,
        len(data),
    )
    return header + compressed + trailer


class _GzipMember(io.RawIOBase):
    """A stream over a single gzip member that decompresses on demand."""

    def __init__(self, file: BinaryIO, start: int) -> None:
        file.seek(start)
        self._file = file
        self._input = file.read(_INFLATE_CHUNK_BYTES)
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        header = self._input.ljust(_MEMBER_HEADER_BYTES)
        magic, extra_field, length, _ = struct.unpack_from(
            _MEMBER_HEADER_FORMAT, header
        )
        has_skip_length = (magic, extra_field) == (
            _GZIP_MAGIC_WITH_EXTRA,
            _SKIP_LENGTH_FIELD,
        ) and length > 0
        self.stated_end = start + length if has_skip_length else None

    @property
    def end(self) -> int:
        """The member's end offset. Only valid once the member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._input or self._file.read(
                max(_INFLATE_CHUNK_BYTES, len(buffer) // 4)
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if not compressed and not data:
                raise CorruptArchiveError("a gzip member is cut off")
            self._input = self._inflater.unconsumed_tail
        buffer[: len(data)] = data
        return len(data)


def _advance_to_next_record(stream: io.BufferedReader) -> bool:
    """Skip the blank lines between records and return whether any data remains."""
    while (next_byte := stream.peek(1)[:1]) in (b"\r", b"\n"):
        stream.read(1)
    return bool(next_byte)


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, but no more than ``max_bytes``."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (_CRLF, b"\n"):
            break
    return bytes(header_block)
