"""Extract the ZIP archives in which feeds are downloaded."""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from typing import IO

from pyspark.sql import DataFrame, SparkSession

from claimlake.runtime import materialize
from claimlake.sources.files import list_feed_files, repartition_files
from claimlake.sources.paths import qualify_path
from claimlake.sources.storage import (
    CHUNK_BYTES,
    Record,
    StagedFiles,
    flat_map_files,
    open_content,
    sanitize_filename,
    register_pickle_by_value,
)

ZONE = "downloads"

_REPORT_SCHEMA = (
    "archive_path string, member string, feed string, status string, size_bytes bigint, "
    "line_count bigint, content_md5 string, extracted_path string, error string"
)
# Errors raised by corrupt archives. Storage failures raise OSError and trigger a task retry.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


def extract_archives(
    spark: SparkSession, download_dir: str, extracted_dir: str
) -> DataFrame:
    """Extract the archives under ``download_dir/FEED/`` to ``extracted_dir/FEED/ARCHIVE/``.

    Returns one row per member with status ``extracted``, or a single row for an archive that is
    ``empty`` or ``bad``. A corrupt archive produces no files, even if some members are valid.
    Archives are distributed across tasks and streamed, so their size is not limited by memory,
    but a single compressed stream is not splittable. Extraction is idempotent.
    """
    extracted_dir = qualify_path(spark, extracted_dir)
    archives = repartition_files(
        materialize(list_feed_files(spark, download_dir, ZONE))
    )
    return materialize(
        flat_map_files(
            archives, lambda file: _extract_archive(file, extracted_dir), _REPORT_SCHEMA
        )
    )


def _extract_archive(file: Record, extracted_dir: str) -> list[Record]:
    archive_info = {"archive_path": file["file_path"], "feed": file["feed"]}
    folder = file["file_path"].removeprefix(f"{ZONE}/")
    members: dict[str, Record] = {}
    try:
        with StagedFiles(extracted_dir) as staged, open_content(file) as content:
            # zipfile seeks before the start of a tiny archive, which Arrow files do not allow.
            is_small = content.size() <= CHUNK_BYTES
            archive = zipfile.ZipFile(
                io.BytesIO(content.read()) if is_small else content
            )
            for entry in archive.infolist():
                if entry.is_dir():
                    continue
                path = f"{folder}/{sanitize_filename(entry.filename)}"
                with archive.open(entry) as source, staged.create(path) as target:
                    members[entry.filename] = {
                        "extracted_path": path,
                        **_extract_member(source, target),
                    }
    except (*_CORRUPT_ARCHIVE_ERRORS, OSError) as error:
        if isinstance(error, OSError) and str(error) != _BZIP2_CORRUPTION_MESSAGE:
            raise
        return [
            {
                **archive_info,
                "status": "bad",
                "error": f"{type(error).__name__}: {error}",
            }
        ]
    extracted = [
        {**archive_info, "status": "extracted", "member": name, **metadata}
        for name, metadata in members.items()
    ]
    return extracted or [{**archive_info, "status": "empty"}]


def _extract_member(source: IO[bytes], target: IO[bytes]) -> Record:
    """Copy a member in chunks and return its size, line count and MD5 checksum."""
    digest = hashlib.md5(usedforsecurity=False)
    size = newline_count = 0
    last_byte = b"\n"
    while chunk := source.read(CHUNK_BYTES):
        target.write(chunk)
        digest.update(chunk)
        size += len(chunk)
        newline_count += (
            chunk.count(b"\n") + chunk.count(b"\r") - (last_byte + chunk).count(b"\r\n")
        )
        last_byte = chunk[-1:]
    line_count = newline_count + (last_byte not in b"\r\n")
    return {
        "size_bytes": size,
        "line_count": line_count,
        "content_md5": digest.hexdigest(),
    }


register_pickle_by_value(__name__)
