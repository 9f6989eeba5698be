"""Spark data source for reading and writing WARC archives."""

from __future__ import annotations

import io
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlake.llm.http_body import UndecodableBody, decode_body
from claimlake.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    gzip_member,
    parse_header_fields,
    read_records,
)
from claimlake.sources.paths import qualify_path
from claimlake.sources.storage import iter_record_batches, resolve_filesystem

Row = dict[str, Any]

SCHEMA = """
    file string, offset long, record_type string, record_id string, date string,
    target_uri string, content_type string, payload_digest string, refers_to string,
    content_length long, headers map<string, string>, http_head string, http_status int,
    http_content_type string, payload binary, error string"""

# WARC headers exposed as top-level columns. All others go in the ``headers`` map column.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_WARC_COLUMNS = {"file", "offset", "content_length", *HEADER_COLUMNS}
_HTTP_COLUMNS = {"http_status", "http_content_type"}
_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_HTTP_STATUS_PATTERN = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
# Extracted text (WET) and metadata (WAT) are stored as WARC records too.
_ARCHIVE_NAME_PATTERN = re.compile(r"\.(warc|wet|wat)(\.gz)?\Z", re.IGNORECASE)
_SPLIT_INDEX_SUFFIX = ".cuts"
_BUFFER_BYTES = 1 << 16


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    **options: object,
) -> DataFrame:
    """Read WARC records from a single archive, or recursively from a directory.

    A single archive can have any name. In a directory, only files ending in ``.warc``, ``.wet`` or
    ``.wat`` are read, with or without ``.gz`` and ignoring case. Gzip compression is detected from
    the magic bytes.

    Filters on header columns are pushed down and applied before the payload is read. Spark does
    not support column pruning for Python data sources, so omit ``payload`` from ``columns`` to
    avoid reading payloads.

    ``columns`` may also include ``text``: the payload dechunked, decompressed and decoded by
    ``decode_body``. A record that cannot be decoded is still returned, with null ``text`` and the
    reason in ``error``.

    Options:
        partition_bytes: Target input size per task; 16 MiB by default. Small files are packed
            together. A large file is split if its ``.cuts`` index lists split offsets.
        on_error: ``fail`` (the default), or ``report`` to stop reading a corrupt byte range and
            emit a row with only ``file``, ``offset`` and ``error`` set.
        max_inflated_bytes: Maximum decompressed size of one payload; 64 MiB by default.
    """
    _register_data_source(spark)
    schema = StructType.fromDDL(SCHEMA)
    selected_columns = list(columns or schema.names)
    schema.add("text", "string")
    reader = spark.read.format(WarcDataSource.name()).options(**options)
    reader.schema(
        StructType(
            [schema[name] for name in dict.fromkeys(["offset", *selected_columns])]
        )
    )
    # For an unfiltered query, Spark would reuse the last scan planned for this DataFrame, including
    # its pushed filters. An always-true filter forces it to replan the scan for each query.
    return (
        reader.load(qualify_path(spark, path))
        .where("offset >= 0")
        .select(*selected_columns)
    )


def write_warc(records_df: DataFrame, output_dir: str, **options: object) -> None:
    """Append WARC archives to a directory. Files become visible once all tasks have succeeded.

    ``records_df`` must have ``record_type``, ``record_id`` and ``date``. The other
    ``HEADER_COLUMNS``, ``headers``, ``http_head`` and ``payload`` are optional. Nulls are omitted.

    Options:
        compression: ``gzip`` (the default; one member per record) or ``none``.
        file_bytes: Size at which the writer rolls over to a new file; 1 GiB by default.
        cut_bytes: Interval between split offsets in each ``.cuts`` index; 4 MiB by default.
    """
    spark = records_df.sparkSession
    _register_data_source(spark)
    writer = records_df.write.format(WarcDataSource.name()).options(**options)
    writer.save(qualify_path(spark, output_dir), mode="append")


class WarcDataSource(ds.DataSource):
    """Data source for the ``warc`` format. See ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to a folder; use the mode 'append'"
            )
        return WarcWriter(self.options)


@dataclass
class WarcInputPartition(ds.InputPartition):
    """The byte ranges read by one task, as ``(file, start, stop)`` tuples."""

    ranges: list[tuple[str, int, int]]


class WarcReader(ds.DataSourceReader):
    """Reads every record's headers, and its content only if it matches the pushed filters."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self._schema = schema
        self._path = options["path"].rstrip("/")
        self._partition_bytes = int(options.get("partition_bytes", 16 << 20))
        self._max_inflated_bytes = int(options.get("max_inflated_bytes", 64 << 20))
        self._report_errors = {"fail": False, "report": True}[
            options.get("on_error", "fail")
        ]
        self._warc_filters: list[ds.Filter] = []
        self._http_filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for predicate in filters:
            column = _get_filter_column(predicate)
            if column in _WARC_COLUMNS:
                self._warc_filters.append(predicate)
            elif column in _HTTP_COLUMNS:
                self._http_filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[WarcInputPartition]:
        partitions = [WarcInputPartition([])]
        current_bytes = 0
        for file, start, stop in self._ranges():
            if current_bytes and current_bytes + stop - start > self._partition_bytes:
                partitions.append(WarcInputPartition([]))
                current_bytes = 0
            partitions[-1].ranges.append((file, start, stop))
            current_bytes += stop - start
        return partitions

    def read(self, partition: WarcInputPartition) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            self._rows(*byte_range) for byte_range in partition.ranges
        )
        return iter_record_batches(rows, to_arrow_schema(self._schema))

    def _ranges(self) -> Iterator[tuple[str, int, int]]:
        filesystem, root = resolve_filesystem(self._path)
        file_infos = filesystem.get_file_info([root, root + _SPLIT_INDEX_SUFFIX])
        if not (is_single_file := file_infos[0].is_file):
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {info.path: info.size for info in file_infos if info.is_file}
        for path in sorted(
            path
            for path in sizes
            if is_single_file or _ARCHIVE_NAME_PATTERN.search(path)
        ):
            split_offsets = []
            if (
                sizes[path] > self._partition_bytes
                and path + _SPLIT_INDEX_SUFFIX in sizes
            ):
                with filesystem.open_input_file(
                    path + _SPLIT_INDEX_SUFFIX
                ) as index_file:
                    split_offsets = [
                        int(offset) for offset in index_file.read().split()
                    ]
            for start, stop in pairwise([0, *split_offsets, sizes[path]]):
                yield self._path + path.removeprefix(root), start, stop

    def _rows(self, file: str, start: int, stop: int) -> Iterator[Row]:
        filesystem, path = resolve_filesystem(file)
        with io.BufferedReader(
            filesystem.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            try:
                for record in read_records(stream, start, stop):
                    start = record.offset
                    if row := self._row(file, record):
                        yield row
            except CorruptArchiveError as error:
                if not self._report_errors:
                    raise CorruptArchiveError(f"{file}: {error}") from error
                row = {"file": file, "offset": start, "error": str(error)}
                if _matches_filters(row, self._warc_filters + self._http_filters):
                    yield row

    def _row(self, file: str, record: WarcRecord) -> Row | None:
        extra_headers = dict(record.headers)
        row = {
            column: extra_headers.pop(name.lower(), None)
            for column, name in HEADER_COLUMNS.items()
        }
        length = int(extra_headers.pop("content-length"))
        row.update(
            file=file,
            offset=record.offset,
            content_length=length,
            headers=extra_headers,
        )
        if not _matches_filters(row, self._warc_filters):
            return None
        if http_head := record.read_http_head():
            status_match = _HTTP_STATUS_PATTERN.match(http_head)
            row.update(
                http_head=http_head, http_status=status_match and int(status_match[1])
            )
            row["http_content_type"] = parse_header_fields(http_head).get(
                "content-type"
            )
        if not _matches_filters(row, self._http_filters):
            return None
        if "payload" in self._schema.names or "text" in self._schema.names:
            row["payload"] = record.read_payload()
        return row | self._decoded(row) if "text" in self._schema.names else row

    def _decoded(self, row: Row) -> Row:
        http_head = row.get("http_head")
        headers = (
            parse_header_fields(http_head)
            if http_head
            else {"content-type": row["content_type"] or ""}
        )
        try:
            text = decode_body(headers, row["payload"], self._max_inflated_bytes)
        except UndecodableBody as error:
            return {"error": str(error)}
        # Encode the text as bytes so that it counts toward the batch size.
        return {"text": text.encode(errors="replace")}


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The final names of the files staged by one task."""

    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files and renames only those of committed tasks."""

    def __init__(self, options: dict[str, str]) -> None:
        self._folder = options["path"].rstrip("/")
        self._gzipped = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self._file_bytes = int(options.get("file_bytes", 1 << 30))
        self._cut_bytes = int(options.get("cut_bytes", 4 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_record in records:
            file_names += self._write_file(chain([first_record], records))
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = resolve_filesystem(self._folder)
        filesystem.create_dir(root)
        for name in (name for message in messages for name in message.names):
            filesystem.move(_staging_path(root, name), f"{root}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, root = resolve_filesystem(self._folder)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(_staging_path(root, name))

    def _encode(self, row: Row) -> bytes:
        column_headers = [
            (name, row.get(column)) for column, name in HEADER_COLUMNS.items()
        ]
        headers = [
            header
            for header in column_headers + (row.get("headers") or [])
            if header[1] is not None
        ]
        block = (row.get("http_head") or "").encode("latin-1") + (
            row.get("payload") or b""
        )
        record = encode_record(headers, block)
        return gzip_member(record) if self._gzipped else record

    def _write_file(self, records: Iterator[bytes]) -> list[str]:
        """Write one archive up to the size limit, and return its name and any split index's."""
        filesystem, root = resolve_filesystem(self._folder)
        filesystem.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.warc" + (".gz" if self._gzipped else "")
        split_offsets, bytes_written = [0], 0
        with filesystem.open_output_stream(
            _staging_path(root, name), None, _BUFFER_BYTES
        ) as archive:
            for record in records:
                if bytes_written - split_offsets[-1] >= self._cut_bytes:
                    split_offsets.append(bytes_written)
                bytes_written += archive.write(record)
                if bytes_written >= self._file_bytes:
                    break
        if len(split_offsets) == 1:
            return [name]
        with filesystem.open_output_stream(
            _staging_path(root, name + _SPLIT_INDEX_SUFFIX), None
        ) as index_file:
            index_file.write(
                "".join(f"{offset}\n" for offset in split_offsets[1:]).encode()
            )
        return [name + _SPLIT_INDEX_SUFFIX, name]


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _staging_path(root: str, name: str) -> str:
    return f"{root}/.{name}.partial"


def _get_filter_column(predicate: ds.Filter) -> str | None:
    """Return the filter's column, or None if ``_evaluate_filter`` does not support the filter."""
    if isinstance(predicate, ds.Not):
        return _get_filter_column(predicate.child)
    is_supported = type(predicate) in _COMPARISONS or isinstance(
        predicate, (ds.IsNull, ds.IsNotNull)
    )
    return (
        predicate.attribute[0]
        if is_supported and len(predicate.attribute) == 1
        else None
    )


def _matches_filters(row: Row, filters: list[ds.Filter]) -> bool:
    return all(_evaluate_filter(row, predicate) for predicate in filters)


def _evaluate_filter(row: Row, predicate: ds.Filter) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, where comparing with null returns None."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(row, predicate.child)
        return None if child_result is None else not child_result
    value = row.get(predicate.attribute[0])
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if value is None or predicate.value is None:
        return None
    return _COMPARISONS[type(predicate)](value, predicate.value)
