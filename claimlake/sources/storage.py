"""Byte-level file access for tasks, on any store that Arrow's file systems can reach."""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

CHUNK_BYTES = 1 << 20

_URI_PATTERN = re.compile(r"(?:([a-z][a-z0-9+.-]*):(//[^/]*)?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MAX_NAME_LENGTH = 200
_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 << 20

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions along with each task, so executors need no copy of the library."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path within it. Nothing is percent-decoded.

    A path without a scheme is local here, so pass what a user gave through ``qualified_path``.
    """
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    store = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
    if store not in _filesystem_cache:
        _filesystem_cache[store] = fs.FileSystem.from_uri(store)
    filesystem, base = _filesystem_cache[store]
    return filesystem, base.rstrip("/") + path


def iter_folder_entries(
    folder: str, recursive: bool
) -> Iterator[tuple[str, fs.FileInfo]]:
    """What lies in a folder, each with its relative path.

    A mounted folder is streamed, so it may hold any number of files. Of an object store, Arrow
    offers only whole listings.
    """
    filesystem, root = resolve_filesystem(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(
            fs.FileSelector(root, recursive=recursive)
        ):
            yield info.path[len(root) + 1 :], info
        return
    with os.scandir(root) as entries:
        for entry in entries:
            yield entry.name, filesystem.get_file_info(entry.path)
            if recursive and entry.is_dir():
                below = iter_folder_entries(entry.path, recursive)
                yield from ((f"{entry.name}/{path}", info) for path, info in below)


def sanitize_filename(name: str) -> str:
    """An untrusted name as a single file name that cannot leave its folder.

    Different names stay different, and the suffix is kept.
    """
    escaped = (
        re.sub(r"^[._]", lambda m: f"%{ord(m[0]):02X}", quote(name, safe=" ()")) or "%"
    )
    if len(escaped) <= _MAX_NAME_LENGTH:
        return escaped
    return f"{hashlib.sha256(name.encode()).hexdigest()}-{escaped[-100:]}"


class StagedFiles:
    """Files that take their real names only if the ``with`` block ends without an error.

    Until then they lie under hidden names directly in ``root``, so a lost or duplicate task
    never leaves half a file where a reader would look for it.
    """

    def __init__(self, root: str) -> None:
        self._filesystem, self._root = resolve_filesystem(root)
        self._staged: list[tuple[str, str]] = []

    def __enter__(self) -> StagedFiles:
        self._filesystem.create_dir(self._root)
        return self

    def create(self, relative_path: str) -> pa.NativeFile:
        """Open a file for writing. Of two files with one path, the later wins."""
        if {"", ".", ".."} & set(relative_path.split("/")):
            raise ValueError(f"{relative_path!r} is not a plain path inside the folder")
        hidden = f"{self._root}/.{uuid.uuid4().hex}.partial"
        stream = self._filesystem.open_output_stream(hidden, compression=None)
        self._staged.append((hidden, f"{self._root}/{relative_path}"))
        return stream

    def __exit__(self, error_type: type[BaseException] | None, *_: object) -> None:
        for hidden, final in self._staged:
            if error_type is None:
                self._filesystem.create_dir(posixpath.dirname(final))
                self._filesystem.move(hidden, final)
            else:
                self._filesystem.delete_file(hidden)


def open_content(file: Record) -> pa.NativeFile:
    """Open a file record for random access, by its ``file_content`` or its ``location``."""
    if "file_content" in file:
        if file["file_content"] is None:
            raise FileNotFoundError("A listed file has no content")
        return pa.BufferReader(file["file_content"])
    filesystem, path = resolve_filesystem(file["location"])
    return filesystem.open_input_file(path)


def iter_record_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Records as Arrow batches that are bounded in rows and in the bytes of binary values."""
    pending, pending_bytes = [], 0
    for record in records:
        pending.append(record)
        pending_bytes += sum(
            len(value) for value in record.values() if isinstance(value, bytes)
        )
        if len(pending) >= _BATCH_ROWS or pending_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def flat_map_files(
    files: DataFrame,
    handle: Callable[[Record], Iterable[Record]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``handle`` in tasks on each row of ``files`` and return the records that it yields.

    Results leave the task in batches of bounded size, however much one file yields.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (file for batch in batches for file in batch.to_pylist())
        return iter_record_batches(
            (record for file in listed for record in handle(file)), arrow_schema
        )

    return files.mapInArrow(run, struct)


register_pickle_by_value(__name__)
